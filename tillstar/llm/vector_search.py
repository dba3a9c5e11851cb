"""Exact search for the largest inner products, pruned by vector length.

Vectors are grouped by length, longest first. The longest ones give every query a score that
its k-th result reaches at least. In every other group that score, divided by the query's
length and the group's greatest, is the cosine that a vector must reach: above one the whole
group is skipped; near one few vectors pass a bound from their leading coordinates; and if it
is low, only lengths are tested. Products of what remains are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import shared_folder

# Above this cosine the leading coordinates are worth a product of their own.
COORDINATES_FROM = 0.5


def scaled(column: str, factor: int) -> Column:
    """Each component times ``factor``, rounded down to an integer; null if any is not finite."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(F.col(column).isNotNull() & ~bad, F.transform(column, lambda x: F.floor(x.cast("double") * factor)))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products: as doubles where no sum can reach 2**53, else as integers."""
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if top < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def candidates(queries: np.ndarray, least: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, vector, score)`` of all pairs that reach the query's ``least`` score."""
    lengths, sizes = (np.sqrt((x.astype(float) ** 2).sum(1)) for x in (queries, vectors))
    slack = 1e-9 * (lengths * sizes.max(initial=0) + 1)
    cosine = (least - slack) / np.maximum(lengths * sizes.max(initial=0), 1e-300)
    active = np.flatnonzero(cosine <= 1)
    found = []
    for steep in (True, False):
        some = active[(cosine[active] > COORDINATES_FROM) == steep]
        if not len(some):
            continue
        possible = lengths[some, None] * sizes[None] >= (least - slack)[some, None]
        if steep:
            # Leading coordinates exactly, the others by the product of their lengths.
            lead = max(1, queries.shape[1] // 4)
            rest = [np.sqrt((x[:, lead:].astype(float) ** 2).sum(1)) for x in (queries[some], vectors)]
            bound = queries[some, :lead].astype(float) @ vectors[:, :lead].T.astype(float) + np.outer(*rest)
            possible &= bound >= (least - slack)[some, None]
        columns = np.flatnonzero(possible.any(0))
        scores = _products(queries[some], vectors[columns])
        q, v = np.nonzero(possible[:, columns] & (scores >= least[some, None]))
        found.append((some[q], columns[v], scores[q, v]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``(dims, block, ids, vectors)``: vectors of one dimension in blocks of similar length."""
    length = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    known = rows.where("vec_id is not null and embedding is not null").select("vec_id", "embedding", F.size("embedding").alias("dims"), length.alias("square"))
    parts = max(1, -(-known.count() // size))
    ranged = known.repartitionByRange(parts, F.desc("square"), "vec_id").withColumn("block", F.spark_partition_id())
    return ranged.groupBy("dims", "block").agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("embedding")).alias("vectors"))


def top_products(queries: DataFrame, vectors: DataFrame, k: int, block: int = 4096) -> DataFrame:
    """The ``k`` largest products of each query with the vectors of other ids.

    Both tables have ``vec_id`` and an integer array ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query
    with fewer partners gets all. Rows with a null id or vector take no part; vectors are
    compared within their dimension; other columns are ignored. Both sides meet in blocks,
    so no task holds more than two blocks at a time.
    """
    shared_folder(vectors.sparkSession)
    left = _blocks(queries, 1024).select("dims", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).checkpoint()
    right = _blocks(vectors, block).checkpoint()
    kind = "query_id long, vec_id long, score long"

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                q, v = (np.asarray(x, dtype=np.int64).reshape(-1, row.dims) for x in (row.queries, row.vectors))
                ids, others = np.asarray(row.query_ids), np.asarray(row.ids)
                least = np.full(len(ids), -(2**62)) if row.least is None else np.asarray(row.least, dtype=np.int64)
                a, b, score = candidates(q, least, v)
                other = ids[a] != others[b]
                a, b, score = a[other], b[other], score[other]
                order = np.lexsort((others[b], -score, a))
                a, b, score = a[order], b[order], score[order]
                rank = np.arange(len(a)) - np.searchsorted(a, a)
                yield pd.DataFrame({"query_id": ids[a], "vec_id": others[b], "score": score})[rank < k]

    longest = right.groupBy("dims").agg(F.min("block").alias("block"))
    first = left.join(right.join(longest, ["dims", "block"]), "dims").withColumn("least", F.lit(None).cast("array<long>")).mapInPandas(compare, kind)
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("reached"))
    asked = left.select("dims", "query_block", F.posexplode("query_ids").alias("at", "query_id")).join(reached, "query_id", "left")
    least = asked.groupBy("dims", "query_block").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", F.coalesce("reached", F.lit(-(2**62))).alias("s")))), lambda x: x.s).alias("least"))
    every = left.join(least, ["dims", "query_block"]).join(right, "dims").repartition(F.col("query_block"), F.col("block")).mapInPandas(compare, kind)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
