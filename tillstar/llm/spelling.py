"""Groups spelling variants: a word points to a far more frequent word one edit away.

Two words differ by one inserted, deleted or replaced character exactly if their common prefix and
their common suffix together are at least as long as the longer word without one character. Words
are compared densely, tile by tile, as matrices of padded code points. Only words that can match
meet: the place of the edit lies in one section of the word, so both words share all that stands
outside of it. A pair counts in the section of its first difference alone, hence once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import shared_folder

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

GROUP = ["size", "section", "key", "first", "second"]
# Cells of one comparison of tiles, and rows of a tile.
CELLS, TILE = 2**22, 64


def _lower(word: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    ascii_only = F.octet_length(word) == F.length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))


def occurrences(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of Latin letters in ``text``, A-Z in lower case.

    A null or empty text has none; a repeated row counts again; other columns are ignored.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"), F.lit(1))).alias("run"))
    return runs.select("doc_id", _lower(F.col("run")).alias("word"))


def _bounds(size: Column, section: int, sections: int) -> tuple[Column, Column]:
    return tuple(F.floor(size * j / sections).cast("int") for j in (section, section + 1))


def _keys(words: DataFrame, sections: int) -> DataFrame:
    """Each word once for every section and for either length that the longer word of a pair can have."""
    found = []
    for more in (0, 1):
        size = F.length("word") + more
        for j in range(sections):
            start, stop = _bounds(size, j, sections)
            tail = size - stop
            key = F.xxhash64(F.substring("word", F.lit(1), start), F.substring("word", F.length("word") - tail + 1, tail))
            found.append(F.struct(size.alias("size"), F.lit(j).alias("section"), key.alias("key")))
    return words.select("word", "n", F.explode(F.array(*found)).alias("k")).select("word", "n", "k.*")


def _split(keys: DataFrame, block: int) -> DataFrame:
    """Deal groups of more than ``block`` words out as pairs of blocks."""
    large = keys.groupBy("size", "section", "key").count().where(F.col("count") > block)
    parts = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    dealt = keys.join(large, ["size", "section", "key"], "left").withColumn("parts", parts)
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select("size", "section", "key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "word", "n")


def _tile_pairs(codes: np.ndarray, ends: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows of one group that are an edit apart, as ``(row, later row, common prefix)``.

    ``codes`` are aligned to the left and ``ends`` to the right; ``group`` never falls.
    """
    size = codes.shape[1]
    side = int(min(TILE, max(1, (CELLS // size) ** 0.5), len(codes)))
    tiles = -(-len(codes) // side)
    extra = tiles * side - len(codes)
    group = np.pad(group, (0, extra), constant_values=-1).reshape(tiles, side)
    left, right = (np.pad(x, ((0, extra), (0, 0))).reshape(tiles, side, size) for x in (codes, ends))
    last = group.max(1)
    step = max(1, CELLS // (side * side * 8))
    for apart in range(tiles):
        meeting = np.flatnonzero(last[: tiles - apart] >= group[apart:, 0])
        if not len(meeting):
            return
        for at in range(0, len(meeting), step):
            a = meeting[at : at + step]
            b = a + apart
            possible = group[a][:, :, None] == group[b][:, None, :]
            if not apart:
                possible &= np.triu(np.ones((side, side), bool), 1)
            common = []
            for text, places in ((left, range(size)), (right, range(size - 1, -1, -1))):
                alive, length = possible.copy(), np.zeros(possible.shape, np.int32)
                for place in places:
                    alive &= text[a, :, place][:, :, None] == text[b, :, place][:, None, :]
                    if not alive.any():
                        break
                    length += alive
                common.append(length)
            t, i, j = np.nonzero(possible & (common[0] + common[1] >= size - 1))
            x, y = a[t] * side + i, b[t] * side + j
            real = (x < len(codes)) & (y < len(codes))
            yield x[real], y[real], common[0][t, i, j][real]


def _compare(frame: pd.DataFrame, sections: int) -> pd.DataFrame:
    """Number and best of each word's near words, within whole groups of sorted rows."""
    found = []
    for size, rows in frame.groupby("size", sort=False):
        words = rows["word"].to_numpy(dtype=f"U{size}")
        codes = words.view(np.uint32).reshape(len(words), size)
        codes = codes.astype(np.min_scalar_type(int(codes.max())))
        short = codes[:, -1] == 0
        ends = np.where(short[:, None], np.roll(codes, 1, axis=1), codes)
        change = (rows[GROUP] != rows[GROUP].shift()).any(axis=1).to_numpy()
        own, section, n = (rows[c].to_numpy() for c in ("own", "section", "n"))
        mixed = (rows["first"] != rows["second"]).to_numpy()
        rank = np.unique(words, return_inverse=True)[1]
        near = []
        for a, b, prefix in _tile_pairs(codes, ends, np.cumsum(change)):
            place = np.minimum(prefix, size - 1)
            inside = (section[a] * size // sections <= place) & (place < (section[a] + 1) * size // sections)
            keep = inside & ~(short[a] & short[b]) & (~mixed[a] | (own[a] != own[b]))
            near.append(np.stack([a[keep], b[keep]]))
        if not near:
            continue
        pairs = np.concatenate(near, axis=1)
        word, other = np.concatenate([pairs, pairs[::-1]], axis=1)
        order = np.lexsort((rank[other], -n[other], word))
        word, other = word[order], other[order]
        which, first, count = np.unique(word, return_index=True, return_counts=True)
        best = other[first]
        found.append(pd.DataFrame({"word": words[which], "n_near": count, "best_n": n[best], "best": words[best]}))
    return pd.concat(found) if found else pd.DataFrame({"word": [], "n_near": [], "best_n": [], "best": []})


def near_words(words: DataFrame, sections: int = 3, block: int = 2048) -> DataFrame:
    """``(word, n_near, best_n, best)``: parts of each word's near words, to be added up.

    ``words`` has distinct words of at least ``sections`` characters with their counts ``n``. More
    sections make smaller groups and more rows. Groups beyond ``block`` words are compared as pairs
    of blocks by several tasks.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            unfinished = (frame[GROUP] == frame[GROUP].iloc[-1]).all(axis=1).to_numpy()
            rest = frame[unfinished]
            yield _compare(frame[~unfinished], sections)
        if rest is not None:
            yield _compare(rest, sections)

    dealt = _split(_keys(words, sections), block)
    return dealt.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(compare, "word string, n_near long, best_n long, best string")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``forms(word, form)`` lead. Each pass doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(found: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The frequent words of ``found(word)``, each with the spelling that it is a variant of.

    Words with at least ``least_length`` characters and ``least_count`` occurrences take part. A
    word's ``form`` is its most frequent near word (ties: the first by code points) if that has at
    least ``ratio`` times its occurrences, else null; ``root`` is the last word that forms lead to.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Null words are left out,
    repeated rows are occurrences, other columns are ignored, and an empty table gives no rows.
    """
    shared_folder(found.sparkSession)
    words = found.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = words.where(F.col("n") >= least_count).checkpoint()
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less:long,best:string>").alias("best"))
    near = near_words(words).select("word", F.lit(None).cast("long").alias("n"), "n_near", F.struct((-F.col("best_n")).alias("less"), "best").alias("best"))
    joined = none.union(near).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    far = -F.col("best.less") >= ratio * F.col("n")
    judged = joined.select("word", F.when(far, F.col("best.best")).alias("form"), "n", "n_near", F.when(far, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
