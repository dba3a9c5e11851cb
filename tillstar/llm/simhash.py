"""Near duplicates by SimHash fingerprints, linked through a generalised pigeonhole index.

Two fingerprints that differ in at most ``t`` bits must, for any split of the bits into
parts with thresholds ``t_i`` where the ``t_i + 1`` add up to ``t + 1``, agree within
``t_i`` bits on some part. Bits that vary together share a part, so that the parts are as
independent as the data allow, and the thresholds are those with the fewest expected
probes and candidates, found by dynamic programming on counts over all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.session import shared_folder

BITS = 64
HASH_SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Cost of comparing one candidate pair, in index rows written and read.
PAIR_COST = 0.25


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit majority of the shingles' XXH64 hashes; 0 for a text without words."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), (ends[width - 1 :] - 1).tolist())
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, n, 65536):
        ones += np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)`` of every row of ``docs(doc_id, text)``; ``fp`` is a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _bit_agreement(fps: DataFrame) -> np.ndarray:
    """64 x 64 absolute correlations of the fingerprint bits, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.asarray(batch.column(0)).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        cells = pa.array(range(BITS * BITS), pa.int32())
        yield pa.RecordBatch.from_arrays([cells, pa.array(total.ravel().astype(np.int64))], ["cell", "n"])

    joint = np.zeros(BITS * BITS)
    for cell, n in fps.select("fp").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        joint[cell] = n
    joint = joint.reshape(BITS, BITS) / max(1, fps.count())
    p = np.diag(joint)
    spread = np.sqrt(np.maximum(np.outer(p * (1 - p), p * (1 - p)), 1e-12))
    return np.abs((joint - np.outer(p, p)) / spread)


def _group_bits(agreement: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each grown from one bit by its closest companions."""
    left, groups = list(range(BITS)), []
    for i in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - i)
        group = [left.pop(0)]
        while len(group) < size:
            best = max(left, key=lambda b: agreement[b, group].sum())
            left.remove(best)
            group.append(best)
        groups.append(group)
    return groups


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def choose_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest threshold for each part; -1 leaves a part out.

    ``costs[i][t + 1]`` is the cost of part ``i`` at threshold ``t``. The thresholds plus
    one add up to ``distance + 1``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for more in range(distance + 2 - used):
                option = (so_far + cost[more], [*chosen, more - 1])
                if used + more not in step or option < step[used + more]:
                    step[used + more] = option
        best = step
    return best[distance + 1]


def plan_index(fps: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, from counts over all rows of ``fps(fp)``."""
    agreement = _bit_agreement(fps)
    n = fps.count()
    layouts = [_group_bits(agreement, parts) for parts in range(2, distance + 2)] or [[list(range(BITS))]]
    masks = [(i, j, _signed(group)) for i, layout in enumerate(layouts) for j, group in enumerate(layout)]
    keys = F.explode(F.array(*[F.struct(F.lit(i * BITS + j).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, j, m in masks]))
    alike = dict(
        fps.select(keys.alias("k")).groupBy("k.part", "k.key").count()
        .groupBy("part").agg(F.sum(F.col("count").cast("double") * F.col("count"))).collect()
    )
    plans = []
    for i, layout in enumerate(layouts):
        costs = []
        for j, group in enumerate(layout):
            probes = [sum(comb(len(group), k) for k in range(t + 1)) for t in range(distance + 1)]
            pairs = alike.get(i * BITS + j, 0.0)
            costs.append([0.0, *[n * (1.0 + p) + PAIR_COST * pairs * p for p in probes]])
        cost, thresholds = choose_thresholds(costs, distance)
        plans.append((cost, [(g, t) for g, t in zip(layout, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def fingerprint_links(fps: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` between rows of ``fps(node, fp)`` at most ``distance`` bits apart.

    Fingerprints are expected once each. Candidates are verified inside the join, so only
    true links leave it; large buckets are split by adaptive skew joins.
    """
    probes, entries = [], []
    for part, (group, threshold) in enumerate(plan_index(fps, distance)):
        key = F.col("fp").bitwiseAND(F.lit(_signed(group)))
        flips = [_signed(c) for k in range(threshold + 1) for c in combinations(group, k)]
        entries.append(F.struct(F.lit(part).alias("part"), key.alias("key")))
        probes += [F.struct(F.lit(part).alias("part"), key.bitwiseXOR(F.lit(f)).alias("key")) for f in flips]
    left = fps.select(F.col("node").alias("a"), F.col("fp").alias("fa"), F.inline(F.array(*probes)))
    right = fps.select(F.col("node").alias("b"), F.col("fp").alias("fb"), F.inline(F.array(*entries)))
    near = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= distance
    on = [left["part"] == right["part"], left["key"] == right["key"], F.col("a") < F.col("b"), near]
    return left.join(right, reduce(lambda x, y: x & y, on)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group ``docs(doc_id, text)`` by linked fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that links reach. Texts without words (null, empty, blank) share
    the fingerprint zero and are linked like any other. Other columns are ignored; rows
    without a ``doc_id`` take no part; a repeated ``doc_id`` gives a row for each of its
    rows; an empty table gives an empty result.
    """
    shared_folder(docs.sparkSession)
    rows = fingerprints(docs.where("doc_id is not null"), shingle_words).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, distance))
    named = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
