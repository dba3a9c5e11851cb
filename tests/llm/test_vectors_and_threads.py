"""Vector search and reply order on small invented rows."""

from __future__ import annotations

import numpy as np

from tillstar.llm import threads, vector_search


def test_top_products_match_all_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=8) * rng.integers(1, 6)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("embedding", vector_search.scaled("embedding", 1024))
    got = vector_search.top_products(vectors.where("vec_id % 100 = 0"), vectors, 5, block=64).collect()
    known = {i: np.floor(1024 * np.float32(v).astype(float)).astype(int) for i, v in rows[:301]}
    expected = []
    for q in (0, 100, 200, 300):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == expected


def test_replies_follow_what_they_quote(spark):
    # Invented mail texts.
    rows = [
        ("a", 1, "user", "Shall we meet?"),
        ("a", 2, "user", "> shall WE   meet?\nYes."),
        ("a", 3, "user", ">> Shall we meet?\n> Yes.\nWhen?"),
        ("a", 4, "user", "> Shall we meet?\nNo."),
        ("a", 5, "user", None),
        (None, 1, "user", "> Yes."),
    ]
    got = {(r.conv_id, r.turn): (r.text, r.parent_turn, r.depth) for r in threads.link_replies(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()}
    assert got == {
        ("a", 1): ("Shall we meet?", None, 0), ("a", 2): ("Yes.", 1, 1), ("a", 3): ("When?", 2, 2),
        ("a", 4): ("No.", 1, 1), ("a", 5): ("", None, 0), (None, 1): ("", None, 0),
    }


def test_deeper_quotes_lead_past_missing_messages(spark):
    # Invented mail texts; the second message, which the third and fourth quote, is missing.
    rows = [
        ("a", 1, "user", "Shall we meet?"),
        ("a", 3, "user", ">> Shall we meet?\n> Yes.\nWhen?"),
        ("a", 4, "user", ">>> Shall we meet?\n>> Yes.\n> Sure?\nAt noon."),
        ("a", 5, "user", ">>> Shall we meet?\n>> Yes.\n> When?\nNow."),
    ]
    got = threads.link_replies(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()
    assert {r.turn: (r.parent_turn, r.depth) for r in got} == {1: (None, 0), 3: (1, 1), 4: (1, 1), 5: (3, 2)}
