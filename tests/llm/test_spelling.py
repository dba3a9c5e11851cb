"""Spelling variants against every pair compared by hand, on invented words."""

from __future__ import annotations

import random

from tillstar.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best
    out = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return out


def found(frame) -> dict[str, tuple]:
    rows = frame.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 8))) for _ in range(400)}
    words |= {"x" * 300, "x" * 299 + "y", "x" * 299, "aaaaaa\U0001f600", "aaaaaa"}
    counts = {w: rng.choice([5, 6, 30, 31, 200]) for w in sorted(words)}
    rows = [(w, i) for w, n in counts.items() for i in range(n)]
    rows += [(None, 1), ("", 1), ("seldom", 1), ("short", 1)] + [("short", 2)] * 9
    table = spark.createDataFrame(rows, "word string, n long")
    assert found(spelling.spelling_variants(table)) == expected(counts)


def test_large_groups_are_compared_in_blocks(spark):
    words = sorted({"common" + a + b for a in "abcdefghij" for b in "abcdefghij"})
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    totals = {}
    for r in spelling.near_words(table, block=7).collect():
        count, best = totals.get(r.word, (0, (0, "")))
        totals[r.word] = (count + r.n_near, min(best, (-r.best_n, r.best)))
    assert totals == {w: (18, min((-words.index(v) - 1, v) for v in words if one_edit_apart(w, v))) for w in words}


def test_forms_lead_to_the_last_word(spark):
    counts = {"abcdefg": 5, "abcdefx": 25, "abcdeyx": 125, "abcdzyx": 625, "abcwzyx": 3125, "abvwzyx": 15625}
    rows = spark.createDataFrame(list(counts.items()), "word string, times int").selectExpr("word", "explode(sequence(1, times)) AS n")
    got = found(spelling.spelling_variants(rows))
    assert {v[1] for v in got.values()} == {"abvwzyx"}
    assert got == expected(counts)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLAN naïve-Co2 ×", "k"), (2, None, "k"), (3, "", "k"), (3, "A\nA", None), (None, "İo", "k")], "doc_id long, text string, word string")
    got = sorted((r.doc_id or 0, r.word) for r in spelling.occurrences(docs).collect())
    assert got == sorted([(1, "Élan"), (1, "Élan"), (1, "naïve"), (1, "co"), (1, "×"), (3, "a"), (3, "a"), (0, "o")])
    assert spelling.spelling_variants(spelling.occurrences(docs.limit(0))).count() == 0
