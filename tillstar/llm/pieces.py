"""Encoding and decoding with a SentencePiece vocabulary, by the best-scoring split.

The split of a text is a longest path: every piece adds its score, and no piece is longer
than ``reach`` characters. A giant text is therefore cut into chunks that are solved apart.
What a chunk needs from its neighbours is only where the first cut at or after its border
lies, so each chunk gives a ``reach`` x ``reach`` matrix of best scores between those border
states. Matrices combine by (max, +), which is associative; the best states at all borders
follow, and every chunk then finds its own pieces between its two states.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NEVER = -(2**60)
UNIT = 16


class PieceModel:
    """The pieces of a model file, scored for the library's encoder and for the scan alike.

    A file of merge ranks has no probabilities; a piece of rank r then counts as the log of
    1 / (r + 1), as word frequencies fall. Scores are whole sixteenths, so the library's sums
    are exact up to about 40,000 characters. A character without a piece is spelled in bytes.
    Of equally good splits the one with the longest last piece is taken, then the one with the
    longest piece before it, and so on, as the library does.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        kind = ModelProto.SentencePiece
        self.names = [p.piece for p in model.pieces]
        self.values = {i: int(p.piece[1:-1], 16) for i, p in enumerate(model.pieces) if p.type == kind.BYTE}
        self.scores = {}
        for i, p in enumerate(model.pieces):
            if p.type == kind.NORMAL:
                score = -round(UNIT * (1 + log(1 + min(-p.score, len(self.names)))))
                self.scores[p.piece], p.score = (score, i), score / UNIT
        self.bytes = {b: i for i, b in self.values.items()}
        # The library takes an unknown character for ten less than the worst piece.
        self.spelled = min(self.scores.values())[0] - 10 * UNIT
        self.reach = max(map(len, self.scores))
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        model.normalizer_spec.add_dummy_prefix = False
        self.library = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.weights = np.zeros(len(self.names), dtype=np.int64)
        for score, i in self.scores.values():
            self.weights[i] = score
        # A spelled character counts once, at its first byte.
        self.weights[[i for i, b in self.values.items() if b >> 6 != 2]] = self.spelled

    def encode(self, marked: str) -> list[int]:
        """Ids of a text with marked spaces."""
        return self.library.encode(marked)

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for, without the mark that encoding puts in front."""
        spelled = b"".join(bytes([self.values[i]]) if i in self.values else self.names[i].encode() for i in ids)
        return spelled.decode("utf-8", "replace").replace(SPACE, " ")[1:]

    def solve(self, text: str, start: int, stop: int) -> tuple[list[int], list[int]]:
        """Best score of a cut at every position, and where the piece before it begins, over
        splits that begin at ``start`` and whose pieces all begin before ``stop``."""
        best, back, scores = [NEVER] * (len(text) + 1), [-1] * (len(text) + 1), self.scores
        best[start] = 0
        for i in range(start, stop):
            if (here := best[i]) == NEVER:
                continue
            for j in range(i + 1, min(i + self.reach, len(text)) + 1):
                found = scores.get(text[i:j])
                if found is None:
                    if j > i + 1:
                        continue
                    found = (self.spelled, -1)
                if here + found[0] > best[j]:
                    best[j], back[j] = here + found[0], i
        return best, back

    def trace(self, text: str, back: list[int], stop: int) -> list[int]:
        """Ids of the pieces that lead to the cut at ``stop``."""
        ids = []
        for start, stop in pairwise(reversed(cuts(back, stop))):
            piece = text[start:stop]
            ids += [self.scores[piece][1]] if piece in self.scores else [self.bytes[b] for b in piece.encode()]
        return ids

    def borders(self, chunk: str, size: int) -> tuple[int, int]:
        """The first and last certain cut of a chunk that all its border states share: pieces
        have space marks only in front."""
        first = next((i for i in range(self.reach, size + 1) if i < len(chunk) and chunk[i] == SPACE != chunk[i - 1]), -1)
        last = next((i for i in range(min(size, len(chunk) - 1), first - 1, -1) if chunk[i] == SPACE != chunk[i - 1]), -1) if first > 0 else -1
        return first, last

    def transfer(self, chunk: str, size: int) -> np.ndarray:
        """Two matrices over the states at both borders: the best scores, and for every last
        state the order in which equally good first states are preferred. ``chunk`` runs on
        past its ``size`` by what a last piece may need."""
        scores, order = np.full((2, self.reach, self.reach), NEVER, dtype=np.int64)
        first, last = self.borders(chunk, size)
        end = first if first > 0 else size
        paths: list[list] = [[] for _ in range(1 if first > 0 else self.reach)]
        for s in range(min(self.reach, end + 1)):
            best, back = self.solve(chunk[:first] if first > 0 else chunk, s, end)
            for e, found in enumerate(paths):
                if end + e < len(best) and best[end + e] > NEVER:
                    found.append((cuts(back, end + e), s, best[end + e]))
        for e, found in enumerate(paths):
            for rank, (_, s, score) in enumerate(sorted(found)):
                scores[s, e], order[s, e] = score, rank
        if first > 0:
            tail = np.full(self.reach, NEVER, dtype=np.int64)
            ends = self.solve(chunk[last:], 0, size - last)[0][size - last :][: self.reach]
            tail[: len(ends)] = ends
            middle = int(self.weights[self.encode(chunk[first:last])].sum()) if last > first else 0
            head = scores[:, :1]
            scores = np.where((head == NEVER) | (tail == NEVER), NEVER, head + middle + tail)
            order = np.repeat(order[:, :1], self.reach, axis=1)
        return np.stack([scores, order])

    def between(self, chunk: str, size: int, entry: int, leave: int) -> list[int]:
        """Ids of the chunk's best split between two border states."""
        first, last = self.borders(chunk, size)
        if first < 0:
            return self.trace(chunk, self.solve(chunk, entry, size)[1], size + leave)
        head = self.trace(chunk, self.solve(chunk[:first], entry, first)[1], first)
        tail = self.trace(chunk[last:], self.solve(chunk[last:], 0, size - last)[1], size - last + leave)
        return head + (self.encode(chunk[first:last]) if last > first else []) + tail


def cuts(back: list[int], stop: int) -> array:
    """The cuts that lead to ``stop``, last one first. The preferred of two equally good splits
    is the lesser one: where one ends, its next cut lies before the border."""
    found = array("i", [stop])
    while (stop := back[stop]) >= 0:
        found.append(stop)
    return found


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The (max, +) product of two matrices of best scores."""
    return np.maximum((left[:, :, None] + right[None]).max(1), NEVER)


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """The best state at every border of a text, which begins and ends at a cut (state 0)."""
    before = [np.where(np.arange(len(matrices[0][0])) == 0, 0, NEVER)[None]]
    for scores, _ in matrices[:-1]:
        before.append(combine(before[-1], scores))
    states = [0]
    for reached, (scores, order) in zip(reversed(before), reversed(matrices)):
        total = reached[0] + scores[:, states[-1]]
        best = np.flatnonzero(total == total.max())
        states.append(int(best[order[best, states[-1]].argmin()]))
    return states[::-1]


@cache
def load_model(path: str) -> PieceModel:
    """One model for each worker process."""
    return PieceModel(path)


def encode_documents(docs: DataFrame, model_file: str, chunk: int = 32_768) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``.

    Texts of more than ``chunk`` characters (at most 40,000) are solved in chunks by different tasks; the
    ids are the same for every ``chunk``. A null
    or empty text has no ids; repeated rows give repeated results; other columns are ignored.
    ``model_file`` must be readable on every worker.
    """

    def ordinary(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model(model_file)
        for frame in frames:
            for i in range(0, len(frame), 500):
                some = frame.iloc[i : i + 500]
                yield pd.DataFrame({"doc_id": some["doc_id"], "ids": [model.encode(SPACE + t.replace(" ", SPACE)) if t else [] for t in some["text"]]})

    def matrices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model(model_file)
        for frame in frames:
            frame["matrix"] = [model.transfer(c, min(chunk, n)).ravel() for c, n in zip(frame["part"], frame["left"])]
            yield frame[["doc_id", "h", "at", "matrix"]]

    def states(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = load_model(model_file).reach
        for frame in frames:
            frame["states"] = [border_states([np.asarray(m["matrix"]).reshape(2, reach, reach) for m in row]) for row in frame["matrices"]]
            yield frame[["doc_id", "h", "states"]]

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model(model_file)
        for frame in frames:
            frame["ids"] = [model.between(c, min(chunk, n), s, e) for c, n, s, e in zip(frame["part"], frame["left"], frame["entry"], frame["leave"])]
            yield frame[["doc_id", "h", "at", "ids"]]

    reach = load_model(model_file).reach
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    short = rows.where(F.length("text") <= chunk).mapInPandas(ordinary, "doc_id long, ids array<int>")
    giant = rows.where(F.length("text") > chunk).groupBy("doc_id", F.concat(F.lit(SPACE), F.replace("text", F.lit(" "), F.lit(SPACE))).alias("text")).count()
    giant = giant.select("doc_id", "text", "count", F.xxhash64("text").alias("h"), F.length("text").alias("n"))
    parts = giant.select("doc_id", "h", "text", "n", F.explode(F.expr(f"sequence(0, (n - 1) div {chunk})")).alias("at")).select(
        "doc_id", "h", "at", F.expr(f"substr(text, at * {chunk} + 1, {chunk + reach - 1})").alias("part"), F.expr(f"n - at * {chunk}").alias("left")
    ).repartition(F.col("h"), F.col("at"))
    solved = parts.mapInPandas(matrices, "doc_id long, h long, at int, matrix array<long>")
    borders = solved.groupBy("doc_id", "h").agg(F.sort_array(F.collect_list(F.struct("at", "matrix"))).alias("matrices")).mapInPandas(states, "doc_id long, h long, states array<int>")
    found = borders.select(F.col("doc_id").alias("d"), F.col("h").alias("g"), "states")
    known = parts.join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("h") == F.col("g"))).select(
        "doc_id", "h", "at", "part", "left", F.expr("states[at]").alias("entry"), F.expr("states[at + 1]").alias("leave"))
    joined = known.mapInPandas(pieces, "doc_id long, h long, at int, ids array<int>").groupBy("doc_id", "h").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("at", "ids"))), lambda x: x.ids)).alias("ids"))
    times = giant.select(F.col("doc_id").alias("d"), F.col("h").alias("g"), "count")
    again = joined.join(times, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("h") == F.col("g")))
    return short.union(again.select("doc_id", F.explode(F.expr("array_repeat(ids, int(count))")).alias("ids")))


def with_decoded(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the decoded ``text`` to every row of ``encoded(doc_id, ids)``; without ids it is empty."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        model = load_model(model_file)
        return pd.Series([model.decode(x.tolist()) if x is not None and len(x) else "" for x in ids], dtype=object)

    return encoded.select("doc_id", "ids", decode("ids").alias("text"))
