"""Removal of passages that an earlier document already has, by prefix-free parsing.

A rolling hash over a few bytes marks trigger positions: the smallest hash among those of
every window of ``length`` bytes. Equal strings have equal triggers, so the phrases between
triggers, each with the bytes that its windows reach into the next ones, recur wherever the
text recurs. The dictionary of distinct phrases settles all repeats of whole phrases; highly
repetitive text costs one entry for each phrase, however often it occurs. Only phrases that
share a trigger and bytes beside it with a different phrase are still undecided. Each of their
strings of ``length`` bytes is hashed, and sorting brings equal hashes together; the smallest
document with a hash keeps the string. No suffix array is built, as only equality over
``length`` bytes matters. The sorting is done in hash ranges, one for each task; their number
follows the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import apply_recommended_conf, shared_folder

TRIGGER = 20
BASE = 0x9E3779B97F4A7C15 | 1
MIX = np.uint64(0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, (2, 256), dtype=np.uint64) | np.uint64(1)
# Keys keep 48 bits; with the values' bits they are never compared alone.
KEY_BITS = np.uint64(0xFFFFFFFFFFFF0000)
# Phrases held by a task before their dictionary is sent on.
BATCH = 1_500_000
# On which side of its trigger an undecided phrase meets another document's.
LEFT, RIGHT = 1, 2
FIELDS = ["bucket", "key", "value", "near", "doc", "at", "count"]


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(BASE, exponent, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def gram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` values, by doubling."""
    done, size, part = None, 1, values
    covered = 0
    while True:
        if length & size:
            if done is None:
                done, covered = part, size
            else:
                n = len(values) - covered - size + 1
                done = part[:n] * _power(covered) + done[size : size + n]
                covered += size
        if covered == length:
            return _mix(done)
        part = part[:-size] * _power(size) + part[size:]
        size *= 2


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


class _Powers:
    """Powers of the base and of its inverse, extended as longer texts come."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, self.up * _power(k)])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(BASE, -k, 1 << 64))])
        return self.up[:n], self.down[:n]


def readable(kept: pd.Series) -> pd.Series:
    """Remaining bytes as text, without the characters that were cut in half."""
    return kept.map(lambda b: None if b is None else bytes(b).decode(errors="ignore"))


def phrases(text: bytes, length: int, powers: _Powers) -> tuple[np.ndarray, ...]:
    """``(trigger, phrase, near, start, count)``: hashes of each phrase's trigger and bytes, and
    the ``count`` windows of ``length`` bytes from ``start`` on that belong to it.

    A window reaches half of what it has besides the trigger to the left or to the right of
    it. ``near`` has four bits of hash for either side, to tell which windows others may share.
    """
    values = BYTE_VALUES[0][np.frombuffer(text, dtype=np.uint8)]
    grams = gram_hashes(values, TRIGGER)
    least = _sliding_min(grams, length - TRIGGER + 1)
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
    start = np.flatnonzero(new)
    count = np.diff(start, append=len(least))
    up, down = powers.upto(len(values))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * up, dtype=np.uint64)])
    phrase = (sums[start + count + length - 1] - sums[start]) * down[start] + count.astype(np.uint64)
    trigger = start + np.lib.stride_tricks.sliding_window_view(grams, length - TRIGGER + 1)[start].argmin(1)
    near, side = np.zeros(len(start), dtype=np.uint8), (length - TRIGGER) // 2
    for shift, first in ((4, trigger - side), (0, trigger + TRIGGER)):
        inside = np.flatnonzero((first >= 0) & (first + side <= len(values)))
        first = first[inside]
        near[inside] |= (_mix((sums[first + side] - sums[first]) * down[first]) >> np.uint64(60) << np.uint64(shift)).astype(np.uint8)
    return least[start], _mix(phrase), near, start, count


def _planes(x: np.ndarray) -> bytes:
    """The values packed byte by byte of equal weight: sorted and small numbers take little."""
    return zstandard.compress(np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes(), 1)


def _values(planes: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(width, -1).T).view(kind).ravel()


def _in_order(key: np.ndarray, value: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorting order by (key, value, doc), and in it whether a row's document comes after the
    first with the same key and value."""
    order = np.lexsort((doc, value, key)).astype(np.int32)
    new = np.ones(len(key), dtype=bool)
    new[1:] = False
    for column in (key, value):
        ordered = column[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    del ordered
    d = doc[order]
    starts = np.flatnonzero(new)
    return order, d > np.repeat(d[starts], np.diff(starts, append=len(d)))


def _differ(key: np.ndarray, side: np.ndarray, value: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether another document has a different value with the same key and side."""
    order = np.lexsort((side, key))
    k, s, v, d = key[order], side[order], value[order], doc[order]
    starts = np.flatnonzero(np.concatenate([[True], (k[1:] != k[:-1]) | (s[1:] != s[:-1])]))
    found = np.ones(len(starts), dtype=bool)
    for x in (v, d):
        found &= np.minimum.reduceat(x, starts) < np.maximum.reduceat(x, starts)
    answer = np.empty(len(key), dtype=bool)
    answer[order] = np.repeat(found, np.diff(starts, append=len(key)))
    return answer


def _decided(doc: np.ndarray, at: np.ndarray, count: np.ndarray, undecided: np.ndarray) -> pa.RecordBatch:
    code = (at.astype(np.int64) << 10) | (count.astype(np.int64) << 2) | undecided
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(code)], ["doc_id", "code"])


def _dictionary(parts: list[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per hash range with the batch's distinct phrases, each from its first document.

    Windows of later documents of the batch are decided here; they travel as rows without keys.
    """
    key, value, near, doc, at, count = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    order, later = _in_order(key, value, doc)
    seen, kept = order[later], order[~later]
    rows = []
    if len(seen):
        seen = seen[np.lexsort((at[seen], doc[seen]))]
        rows.append((int(key[seen[0]] % np.uint64(buckets)), b"", b"", b"", *(_planes(x[seen]) for x in (doc, at, count))))
    bounds = np.searchsorted(key[kept], np.array([i * ((1 << 64) // buckets) for i in range(1, buckets)], dtype=np.uint64))
    for i, some in enumerate(np.split(kept, bounds)):
        if len(some):
            rows.append((i, *(_planes(x[some]) for x in (key, value, near, doc, at, count))))
    kinds = [pa.int32(), *[pa.binary()] * 6]
    for i in range(0, len(rows), 64):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[i : i + 64]), kinds)], FIELDS)


def _first_documents(rows: DataFrame, buckets: int) -> DataFrame:
    """Decide each range: ``(doc_id, code)`` of windows that an earlier document has, and of
    phrases that share their trigger with another document's different phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for _, key, value, near, doc, at, count in zip(*(c.to_pylist() for c in batch.columns)):
                found = _values(doc, "<i8"), _values(at, "<i4"), _values(count, "u1")
                if key:
                    parts.append((_values(key, "<u8"), _values(value, "<u8"), _values(near, "u1"), *found))
                else:
                    yield _decided(*found, np.zeros(len(found[0]), dtype=np.int64))
        if not parts:
            return
        key, value, near, doc, at, count = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        order, later = _in_order(key, value, doc)
        first = order[~later]
        undecided = np.zeros(len(order), dtype=np.int64)
        for flag, side in ((LEFT, near >> 4), (RIGHT, near & 15)):
            undecided[first] |= flag * _differ(key[first], side[first], value[first], doc[first])
        undecided, doc = undecided[order], doc[order]
        told = later | (undecided > 0)
        for i in range(0, len(order), 1 << 20):
            some = np.flatnonzero(told[i : i + (1 << 20)]) + i
            yield _decided(doc[some], at[order[some]], count[order[some]], undecided[some])

    return rows.repartitionById(buckets, F.col("bucket")).mapInArrow(run, "doc_id long, code long")


def repeated_passages(docs: DataFrame, length: int = 50, range_bytes: int = 8 << 20) -> DataFrame:
    """Remove what an earlier document has from every text of ``docs(doc_id, text)``.

    A byte goes if a string of ``length`` bytes that covers it also starts in a document
    with a smaller ``doc_id``; strings lie inside one document and are judged on the input.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining
    bytes. A null text is empty. Rows without a ``doc_id`` are left out; rows that repeat a
    ``doc_id`` count as copies of one document and share its removed spans. Other columns
    are ignored.

    A task sorts the phrases of about ``range_bytes`` of text at a time. A corpus of many terabytes
    wants larger ranges, and executors with the memory for them, to keep their number in the thousands.
    """
    shared_folder(docs.sparkSession)
    # Without it, the phrases' shuffle files stay on disk beside those of the later steps.
    apply_recommended_conf(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    buckets = max(1, -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // range_bytes))
    packed = "bucket int, key binary, value binary, near binary, doc binary, at binary, count binary"

    def send(parse):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            powers, parts, held = _Powers(), [], 0
            for batch in batches:
                for row in zip(*batch.columns):
                    found = parse(powers, *(x.as_py() for x in row))
                    if found is not None:
                        key, value, near, at, count = found
                        # Triggers are minima; mixing spreads them evenly over the ranges.
                        parts.append((_mix(key) & KEY_BITS, value, near, np.full(len(key), row[0].as_py()), at.astype("<i4"), count.astype(np.uint8)))
                        held += len(key)
                    if held >= BATCH:
                        yield from _dictionary(parts, buckets)
                        parts, held = [], 0
            if parts:
                yield from _dictionary(parts, buckets)

        return run

    def whole(powers: _Powers, _: int, text: bytes):
        return phrases(text, length, powers) if len(text) >= length else None

    def suffixes(_: _Powers, __: int, packed: bytes, codes: list[int]):
        text = zstandard.decompress(packed)
        code = np.array(codes, dtype=np.int64)
        code = code[(code >> 10) + ((code >> 2) & 255) + length - 1 <= len(text)]
        if not len(code):
            return None
        first, count = code >> 10, (code >> 2) & 255
        windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, dtype=np.uint8), length)
        trigger = first + gram_hashes(BYTE_VALUES[0][windows[first].T], TRIGGER).argmin(0)
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        # A window with half of its other bytes before the trigger needs the left side shared.
        side = np.where(at <= np.repeat(trigger, count) - (length - TRIGGER) // 2, LEFT, RIGHT)
        at = np.unique(at[np.repeat(code, count) & side > 0])
        if not len(at):
            return None
        hashes = []
        for table in BYTE_VALUES:
            out = np.zeros(len(at), dtype=np.uint64)
            for i in range(length):
                out = out * np.uint64(BASE) + table[windows[at, i]]
            hashes.append(_mix(out))
        return hashes[0], hashes[1] & np.uint64(0xFFFFFFFF), np.zeros(len(at), dtype=np.uint8), at, np.ones(len(at))

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pack(t.as_py()) for t in batch.column(1)], pa.binary())], ["doc_id", "text"])

    # Both joins below read the same shuffled texts; the filter says so to the inner one.
    small = texts.mapInArrow(shrink, "doc_id long, text binary").where("doc_id is not null")
    parsed = _first_documents(texts.mapInArrow(send(whole), packed), buckets).checkpoint()
    undecided = parsed.where("code % 4 > 0").groupBy("doc_id").agg(F.collect_list("code").alias("codes"))
    ordered = _first_documents(small.join(undecided, "doc_id").mapInArrow(send(suffixes), packed), buckets)
    repeated = parsed.union(ordered).where("code % 4 = 0").groupBy("doc_id").agg(F.collect_list("code").alias("codes"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, codes in zip(*(c for c in batch.columns)):
                text = zstandard.decompress(text.as_py())
                code = np.asarray(codes.values, dtype=np.int64) if codes.is_valid else np.empty(0, np.int64)
                edge = np.zeros(len(text) + 1, dtype=np.int64)
                first = code >> 10
                last = first + ((code >> 2) & 255) + length - 1
                fits = last <= len(text)
                np.add.at(edge, first[fits], 1)
                np.add.at(edge, last[fits], -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes() if spans else text
                rows.append((doc_id.as_py(), len(text), len(text) - len(kept), spans, kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            for i in range(0, len(rows), 500):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[i : i + 500]), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return small.join(repeated, "doc_id", "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
