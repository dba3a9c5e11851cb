"""The stages of the corpus pipeline on invented documents, odd ones among them."""

from __future__ import annotations

import random

import corpus_pipeline
from tillstar.llm.passages import repeated_passages

KIND = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def rows(spark, stage, texts):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], KIND)
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in got.collect()), key=str)


def test_near_copies_go_and_documents_without_id_stay(spark):
    a, b = words(1, 200), words(2, 200)
    texts = [(1, a), (2, b), (3, a), (None, a), (None, b)]
    assert rows(spark, corpus_pipeline.drop_near_copies, texts) == sorted([(1, a), (2, b), (None, a), (None, b)], key=str)


def test_only_repeated_passages_are_cut(spark):
    shared = words(3, 20)
    first, second = f"é{shared}", f"own � mark è{shared} end"
    got = rows(spark, corpus_pipeline.cut_repeated_passages, [(1, first), (2, second), (None, second), (4, None)])
    assert got == sorted([(1, first), (2, "own � mark è end"), (None, second), (4, None)], key=str)
    # Both last letters begin with the same byte, which goes; the source's own replacement mark stays.
    got = rows(spark, corpus_pipeline.cut_repeated_passages, [(1, "x" + "β" * 40 + "α"), (2, "�" + "β" * 40 + "γ")])
    assert got == [(1, "x" + "β" * 40 + "α"), (2, "�")]


def test_small_ranges_change_nothing(spark):
    shared = words(4, 30)
    docs = spark.createDataFrame([(i, words(10 + i, 40) + shared + words(50 + i, 40)) for i in range(30)], "doc_id long, text string")
    one, many = (sorted(map(tuple, repeated_passages(docs, range_bytes=b).drop("kept").collect())) for b in (1 << 30, 1000))
    assert one == many and sum(r[2] > 0 for r in one) == 29
