"""Toxic documents found through their sentences, learned from labels of whole documents.

Each document is a bag of sentences. A sentence is toxic with a probability that its words
decide, and the document is toxic if at least one sentence is (a noisy-or with a small
leak). Only documents carry labels; the fit finds out which sentences explain them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[^.!?\n]+")


def features(words: set[str]) -> set[str]:
    """The words and their beginnings, so that inflected forms of an insult share evidence."""
    return words | {w[:n] + "*" for w in words for n in (4, 5) if len(w) > n}


class _Telling(dict):
    """Remembers which words have a weighted feature; emptied when it grows large."""

    def __init__(self, weighted: set[str], limit: int = 500_000):
        super().__init__()
        self.weighted, self.limit = weighted, limit

    def __missing__(self, word: str) -> bool:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = not self.weighted.isdisjoint(features({word}))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights of the sentence score, its bias, and the chance of a toxic document
    without a telling sentence."""

    weights: dict[str, float]
    bias: float
    leak: float

    def sentences(self, text: str | None, telling: dict[str, bool] | None = None) -> list[tuple[int, int, float]]:
        """``(start, end, probability)`` of every sentence that holds a weighted feature."""
        telling = _Telling(set(self.weights)) if telling is None else telling
        low = (text or "").lower()
        words = {w for w in set(WORD.findall(low)) if telling[w]}
        if not words:
            return []
        found = []
        for m in SENTENCE.finditer(low):
            here = words.intersection(WORD.findall(m[0]))
            if here:
                z = self.bias + sum(self.weights[f] for f in sorted(self.weights.keys() & features(here)))
                found.append((m.start(), m.end(), float(1 / (1 + np.exp(-np.clip(z, -30, 30))))))
        return found

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        """Noisy-or of the sentences' probabilities and the leak."""
        clean = 1 - self.leak
        for _, _, p in sentences:
            clean *= 1 - p
        return min(1.0, max(0.0, 1 - clean))


def fit(texts: list[str | None], toxic: np.ndarray, min_docs: int = 5, steps: int = 150, penalty: float = 0.3) -> ToxicityModel:
    """Fit the sentence model by gradient ascent on the documents' likelihood.

    Features (words and their beginnings) seen in fewer than ``min_docs`` documents are left out, and a quadratic
    ``penalty`` draws weights that few documents support towards zero. Without labelled texts of both kinds the
    model only has its leak, the smoothed share of toxic labels.
    """
    prior = float((toxic.sum() + 0.5) / (len(toxic) + 1)) if len(toxic) else 0.0
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return ToxicityModel({}, 0.0, prior)
    in_docs, in_toxic = Counter(), Counter()
    for text, y in zip(texts, toxic):
        present = features(set(WORD.findall((text or "").lower())))
        in_docs.update(present)
        if y:
            in_toxic.update(present)
    # Only features commoner in toxic documents than in others can raise a score.
    n, n_toxic = len(toxic), int(toxic.sum())
    odds = {w: np.log((in_toxic[w] + 0.5) / (n_toxic + 1)) - np.log((c - in_toxic[w] + 0.5) / (n - n_toxic + 1)) for w, c in in_docs.items() if c >= min_docs}
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, x in odds.items() if x > 0.5))}
    rows, cols, doc_of = [], [], []
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall((text or "").lower()):
            present = features(set(WORD.findall(sentence)))
            if ids := sorted(vocabulary[w] for w in present if w in vocabulary):
                rows += [len(doc_of)] * len(ids)
                cols += ids
                doc_of.append(d)
    if not rows:
        return ToxicityModel({}, 0.0, prior)
    rows, cols, doc_of = np.array(rows), np.array(cols), np.array(doc_of)
    weights, bias, leak = np.zeros(len(vocabulary)), -5.0, 0.01
    for w, i in vocabulary.items():
        weights[i] = odds[w]
    seen = np.array([in_docs[w] for w in vocabulary], dtype=float)
    for _ in range(steps):
        z = np.clip(bias + np.bincount(rows, weights[cols], len(doc_of)), -30, 30)
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-9)), n)) * (1 - leak)
        score = np.clip(1 - clean, 1e-9, 1 - 1e-9)
        # d log-likelihood / d z of a sentence: toxic documents pull, others push.
        pull = np.where(toxic[doc_of] > 0, p * clean[doc_of] / score[doc_of], -p)
        gain = np.bincount(cols, pull[rows], len(weights)) - penalty * weights
        weights += gain / (seen + penalty)
        # The leak's own expectation step: the share of toxic documents that no sentence explains.
        leak = float(np.clip((toxic * leak / score).sum() / n, 1e-4, 0.5))
    return ToxicityModel({w: float(weights[i]) for w, i in vocabulary.items() if abs(weights[i]) > 0.5}, bias, leak)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 12_000) -> ToxicityModel:
    """Fit on about ``max_docs`` labelled documents, chosen by a hash of their id.

    ``labels(doc_id, toxic)`` marks documents of ``docs(doc_id, text)``. Rows with a null
    id or label are skipped. The sample is the only data that reaches the driver.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_docs / max(1, marked.count()))
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(marked, "doc_id").select("doc_id", "text", "toxic").toPandas()
    sample = sample.sort_values(["doc_id", "text"], kind="stable")
    return fit(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=float))


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold``) and
    ``offending``, the sentences with a probability of a half or more as
    ``(start, end, probability)`` in characters. A null or empty text scores the leak.
    Repeated rows are scored alike, other columns are ignored.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        telling = _Telling(set(model.weights))
        for frame in frames:
            found = [model.sentences(t, telling) for t in frame["text"]]
            scores = [model.score(s) for s in found]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "score": np.array(scores, dtype=float),
                "predicted": np.array([s >= threshold for s in scores], dtype=np.int32),
                "offending": [[{"start": a, "end": b, "probability": p} for a, b, p in s if p >= 0.5] for s in found],
            })

    kind = "doc_id long, score double, predicted int, offending array<struct<start:int,end:int,probability:double>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, kind)


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores below ``threshold``."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        telling = _Telling(set(model.weights))
        for some in texts:
            yield pd.Series([model.score(model.sentences(t, telling)) for t in some], dtype=float)

    return docs.where(score("text") < threshold)
