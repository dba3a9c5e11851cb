"""Licence notices found in invented texts, whole, reworded, cut and repeated."""

from __future__ import annotations

import random

from tillstar.llm import licences
from tillstar.llm.licences import NOTICES

KIND = "doc_id long, text string, labels string"


def scanned(spark, texts):
    # Other texts make the notices' own words rare.
    rng = random.Random(7)
    filler = [" ".join(rng.choice(["the", "of", "to", "any", "this", "is", "harbour", "mill"]) for _ in range(60)) for _ in range(60)]
    table = spark.createDataFrame([(i, t, "mit") for i, t in enumerate([*texts, *filler])], KIND)
    rows = {r.doc_id: r for r in licences.scan_licences(table).collect()}
    assert len(rows) == len(texts) + len(filler)
    assert all(not rows[i].labels for i in range(len(texts), len(rows)))
    return [rows[i] for i in range(len(texts))]


def test_every_notice_is_found_inside_other_text(spark):
    for notice, row in zip(NOTICES, scanned(spark, ["Some words before. " * 9 + n.text + " and after." * 9 for n in NOTICES])):
        assert notice.label in row.labels
        best = max((n for n in row.notices if n.label == notice.label), key=lambda n: n.share)
        assert best.share == 1 and best.complete and best.first <= 27 <= best.last and row.score == 1


def test_changed_notices(spark):
    bsd = next(n for n in NOTICES if n.label == "bsd").text
    reworded = bsd.replace("above copyright notice", "copyright notice given above").replace("Redistribution and", "Redistribution, in whole or part, and")
    cut = bsd.replace("source and binary forms", "any form")
    rows = scanned(spark, [reworded, cut, " ".join(reversed(bsd.split())), (bsd + " x. ") * 200])
    assert [r.labels for r in rows] == [["bsd"], [], [], ["bsd"]]
    assert 0.6 < rows[0].score < 1 and 0.6 < rows[1].score < 1
    assert {n.first // 40 for n in rows[3].notices} >= set(range(150))


def test_mentions_and_odd_rows(spark):
    texts = ["MIT license mit-LICENSE, Apache\nLicense", "the mit licenses", None, "", "É ü_1 [x] General  Public. license", "w " * 300_000 + "MIT License"]
    table = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)] + [(None, "mit license", None), (0, "again", None)], KIND)
    rows = [(r.doc_id, r.n_words, r.places, r.mentioned, r.score) for r in licences.scan_licences(table).collect()]
    expected = [
        (0, 6, [0, 2, 4], ["apache", "mit"], 1), (1, 3, [], [], 0), (2, 0, [], [], 0), (3, 0, [], [], 0),
        (4, 7, [4], ["gpl"], 1), (5, 300_002, [300_000], ["mit"], 1), (None, 2, [0], ["mit"], 1), (0, 1, [], [], 0),
    ]
    assert sorted(map(str, rows)) == sorted(str((*e[:4], float(e[4]))) for e in expected)
    assert licences.scan_licences(table.limit(0)).count() == 0
