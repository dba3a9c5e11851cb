"""Finds licence notices in texts, also reworded or cut ones, with a positional index of their rare words.

The index holds the words of known notices with their places. For every text and notice, the words that
they share and that the fewest documents have are looked up; where enough of them stand as far apart as
in the notice, its mandatory phrases decide. Plain mentions ("MIT License") count as well.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence.
MENTIONS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Notice:
    """The wording of a licence notice, and the phrases that a copy of it must have."""

    label: str
    text: str
    required: tuple[str, ...]


# The usual notices of common licences.
NOTICES = [
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("free of charge", "without restriction"),
    ),
    Notice(
        "apache",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("in compliance with the license",),
    ),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version",
        ("free software", "gnu general public license"),
    ),
    Notice(
        "lgpl",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
        ("free software", "lesser general public license"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice",
        ("source and binary forms", "with or without modification"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee",),
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
        ("mozilla public license",),
    ),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("released into the public domain",)),
    Notice("cc-by", "Licensed under CC BY 4.0", ("cc by 4",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution 4",)),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ("attribution sharealike",)),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ("attribution noncommercial",)),
]

# ASCII capitals to small letters, and all ASCII characters but letters and digits to blanks.
_FOLD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())

_RESULT = (
    "n_words long, places array<long>, mentioned array<string>, "
    "notices array<struct<label string, first long, last long, share double, complete boolean>>"
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are folded."""
    return (text or "").encode(errors="surrogatepass").translate(_FOLD).split()


def _joined(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def find_phrase(joined: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which ``phrase``, with a blank on both sides, stands in the joined words."""
    found, at, word, counted = [], joined.find(phrase), 0, 0
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        found.append(word)
        at = joined.find(phrase, at + 1)
    return found


@dataclass
class NoticeIndex:
    """Postings of the notices' words, weighed by how few of the ``n_docs`` documents have them."""

    notices: list[Notice]
    frequency: dict[str, int]
    n_docs: int
    rarest: int = 8
    slack: int = 6
    enough: float = 0.6
    postings: list[dict[bytes, np.ndarray]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.weight = {w.encode(): math.log((self.n_docs + 1) / n) for w, n in self.frequency.items() if n}
        self.pairs, self.reach, self.required = [], [], []
        for notice in self.notices:
            words = words_of(notice.text)
            self.postings.append({w: np.flatnonzero([w == x for x in words]) for w in set(words) if w in self.weight})
            self.pairs.append(set(zip(words, words[1:])))
            self.reach.append(sum(sorted((self.weight[w] for w in self.postings[-1]), reverse=True)[: self.rarest]))
            self.required.append([_joined(words_of(p)) for p in notice.required])

    def find(self, words: list[bytes]) -> list[tuple[str, int, int, float, bool]]:
        """``(label, first word, last word, share of the notice's word pairs, whether complete)`` of likely copies.

        ``complete`` tells that all mandatory phrases are there.
        """
        shared = self.weight.keys() & set(words)
        found, places = [], None
        for k, posting in enumerate(self.postings):
            rare = sorted((w for w in posting if w in shared), key=lambda w: (-self.weight[w], w))[: self.rarest]
            least = self.enough * self.reach[k]
            if not rare or sum(self.weight[w] for w in rare) < least:
                continue
            if places is None:
                places = {w: [] for w in shared}
                for i, w in enumerate(words):
                    if w in places:
                        places[w].append(i)
            found += self._aligned(k, words, rare, places, least)
        return found

    def _aligned(self, k: int, words: list[bytes], rare: list[bytes], places: dict, least: float) -> list[tuple]:
        # Where the notice would start by each of its words; starts less than `slack` apart share a cell or its neighbour.
        starts = [np.unique((np.array(places[w])[:, None] - self.postings[k][w]).ravel() // self.slack) for w in rare]
        cells = np.concatenate([np.union1d(s, s + 1) for s in starts])
        weights = np.concatenate([np.full(len(np.union1d(s, s + 1)), self.weight[w]) for s, w in zip(starts, rare)])
        known, which = np.unique(cells, return_inverse=True)
        length, found = len(self.pairs[k]) + 1, []
        for cell in known[np.bincount(which, weights) >= least - 1e-9]:
            first = max(0, int(cell - 1) * self.slack)
            part = words[first : int(cell + 2) * self.slack + length]
            share = len(self.pairs[k] & set(zip(part, part[1:]))) / len(self.pairs[k])
            text = _joined(part)
            found.append((self.notices[k].label, first, first + len(part) - 1, share, all(p in text for p in self.required[k])))
        return found


def word_frequencies(docs: DataFrame, words: set[str]) -> tuple[int, dict[str, int]]:
    """The number of documents, and of those with each of the given ``words``."""
    wanted = {w.encode() for w in words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), 0
        for batch in batches:
            total += batch.num_rows
            for text in batch.column("text"):
                seen.update(wanted.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": ["", *(w.decode() for w in seen)], "n": [total, *seen.values()]})

    rows = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word: r.n for r in rows}
    return counts.pop("", 0), counts


def scan_licences(docs: DataFrame, mentions: dict[str, str] = MENTIONS, notices: list[Notice] = NOTICES) -> DataFrame:
    """``docs(doc_id, text)`` with the licences that every text mentions or carries a notice of.

    Per row: ``n_words``; ``places``, the word numbers of all ``mentions``; ``mentioned`` and ``labels``,
    the licences mentioned, and those mentioned or noticed, both sorted; ``notices``, likely copies of
    ``notices`` with their words and the share of the notice that they hold; and ``score``, the greatest
    share, or 1 for a mention. A null or empty text has none of these. Repeated rows are judged each, a
    null ``doc_id`` is kept, other columns are ignored, and an empty table gives no rows.
    """
    n_docs, frequency = word_frequencies(docs, {w.decode() for n in notices for w in words_of(n.text)})
    index = NoticeIndex(notices, frequency, n_docs)
    phrases = [(_joined(words_of(p)), label) for p, label in mentions.items()]
    ids = docs.schema["doc_id"].dataType.simpleString()
    fields = ("label", "first", "last", "share", "complete")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64()), ("complete", pa.bool_())]))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                joined = _joined(words)
                at = [(place, label) for phrase, label in phrases for place in find_phrase(joined, phrase)]
                rows.append((len(words), sorted(p for p, _ in at), sorted({x for _, x in at}), [dict(zip(fields, n)) for n in index.find(words)]))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n_words", "places", "mentioned", "notices"]
            )

    found = docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {ids}, {_RESULT}")
    noticed = F.transform(F.filter("notices", lambda n: n["complete"]), lambda n: n["label"])
    share = F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))
    return found.select(
        "*", F.array_sort(F.array_union("mentioned", noticed)).alias("labels"), F.when(F.size("places") > 0, 1.0).otherwise(share).alias("score")
    )
