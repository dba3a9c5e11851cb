"""Operations on documents against brute force, on small invented rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import numpy as np
import pytest

from tillstar.llm import packing, passages, personal_data, pieces, quality, simhash, toxicity, urls

# Made-up texts: words without meaning, copies, repeats, blanks and a missing text.
random.seed(5)
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("ntin", "sor", "rako", "vonel", "lim")]
PROSE = [" ".join(w + "." * (i % 9 == 8) for i, w in enumerate(random.choices(WORDS, k=n))) for n in (70, 90, 120, 60, 80)]
TEXTS = [*PROSE, PROSE[0], PROSE[1] + " " + PROSE[2], "é" * 40 + PROSE[3], "kan kan kan kan\nkan kan", "", "  \n", None, "x" * 9000]
KIND = "doc_id long, text string, extra string, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "e", "s") for i, t in enumerate(TEXTS)], KIND).repartition(3)


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return str(Path(folder) / name)


def test_near_duplicates_are_the_components_of_close_fingerprints(docs):
    prints = [simhash.fingerprint(t.encode() if t else None) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                    component[i] = min(component[i], component[j])
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == dict(enumerate(component))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_match_every_window(docs):
    raw = [(t or "").encode() for t in TEXTS]
    first: dict[bytes, int] = {}
    for d, text in enumerate(raw):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], d)
    expected = {}
    for d, text in enumerate(raw):
        gone = {k for i in range(len(text) - 49) if first[text[i : i + 50]] < d for k in range(i, i + 50)}
        expected[d] = bytes(c for k, c in enumerate(text) if k not in gone)
    got = {r.doc_id: bytes(r.kept) for r in passages.repeated_passages(docs).collect()}
    assert got == expected
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_packed_ids_are_the_tokenizers_and_leave_no_gaps(docs):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    for d, text in enumerate(TEXTS):
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == d)
        ids = np.frombuffer(b"".join(i for _, i in own), "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_end_marks_and_long_blanks_have_the_tokenizers_ids():
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    encoder = packing.Encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    blanks = " " * 30_000
    texts = ["a<|endoftext|> b<|endoftext|>", f"a{blanks}b", f"{blanks}\nb", blanks, f"a.{blanks}<|endoftext|>{blanks}\u00a0<|endo", "\n" * 20_000 + "\x1c" + blanks + "\x1c", f"x{' ' * 2_000_000}y"]
    for text in texts:
        assert encoder.ids(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_piece_encoding_in_chunks_gives_the_librarys_ids(spark):
    file = tokenizer_file("piece_bpe_32k.model")
    model = pieces.load_model(file)
    # Made-up texts with many equally good splits, and without blanks.
    texts = [*TEXTS, "a" * 333, " " * 200 + "x", "ab" * 150, "".join(PROSE[0].split()) * 3, "\u6f22\u5b57\x00\U0001f600" * 60, ("ha" * 30 + "   ") * 9, "x\n" * 99]
    library = {i: model.library.encode(pieces.SPACE + t.replace(" ", pieces.SPACE)) if t else [] for i, t in enumerate(texts)}
    for chunk in (40, 64, 101, 32_768):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        encoded = pieces.encode_documents(rows, file, chunk)
        got = {r.doc_id: r for r in pieces.with_decoded(encoded, file).collect()}
        assert {i: r.ids for i, r in got.items()} == library
        assert {i: r.text for i, r in got.items()} == {i: t or "" for i, t in enumerate(texts)}


def test_quality_counts_and_verdicts(docs):
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    for d, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in (i, i + 1, i + 2)}
        assert (rows[d].n_words, rows[d].n_repeat_words) == (len(words), len(covered))
    assert rows[0].kept and not rows[8].kept and not rows[11].kept


def test_a_rule_that_agrees_with_others_counts_more():
    votes = [((1, 1, 0), 900), ((-1, -1, 0), 90), ((1, 1, -1), 5), ((-1, 1, -1), 5)]
    _, adds = quality.estimate(votes, 3)
    assert adds[0][-1] < adds[0][1]


def test_personal_data_is_found_and_replaced(spark):
    # Invented addresses and numbers; the card number only passes the checksum.
    text = "é write to an.na@mail.example.org or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.255, not 10.0.0.256"
    rows = spark.createDataFrame([(1, text, "e", "s"), (2, None, "e", "s"), (3, "", "e", "s")], KIND)
    found = {r.doc_id: [(x.kind, text[x.start : x.stop]) for x in r.spans] for r in personal_data.find_personal_data(rows).collect()}
    assert found == {1: [("email", "an.na@mail.example.org"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")], 2: [], 3: []}
    clean = {r.doc_id: r.text for r in personal_data.remove_personal_data(rows).collect()}
    assert clean == {1: "é write to <EMAIL> or <PHONE>, card <CARD>, host <IP>, not 10.0.0.256", 2: None, 3: ""}


def test_toxic_sentences_are_learned_from_document_labels():
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(400):
        sentences = [" ".join(rng.choices(WORDS, k=8)) for _ in range(5)]
        if i % 4 == 0:
            sentences[rng.randrange(5)] += " zorgle"  # stands for an insult
        texts.append(". ".join(sentences))
        labels.append(float(i % 4 == 0))
    model = toxicity.fit(texts[:300], np.array(labels[:300]))
    scores = [model.score(model.sentences(t)) for t in texts[300:]]
    assert [s >= 0.7 for s in scores] == [y == 1 for y in labels[300:]]
    assert model.score(model.sentences(None)) < 0.5


def test_url_rules_win_and_odd_urls_get_a_verdict(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/")]
    rows = [(1, "http://EXAMPLE.com/en/1?q#f"), (2, "https://a.b.com/x"), (3, None), (4, "no address"), (5, "ftp://x.org")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert got[1] == ("example.com", "/en/1", "example.com/en/", "block")
    assert got[2] == ("a.b.com", "/x", "com/", "allow")
    assert [got[i][:3] for i in (3, 4, 5)] == [("", "", None), ("", "", None), ("x.org", "", None)]
    assert all(got[i][3] in ("allow", "block") for i in got)


def test_personal_data_ignores_clashing_columns_and_odd_rows(spark):
    # Invented address; three different texts share it, so the name beside it becomes a term.
    rows = [(i, f"Zebulon {w} z@example.org", "own", "own", "own") for i, w in enumerate(["writes", "reads", "calls"])]
    rows += [(0, rows[0][1], "own", "own", "own"), (None, "", None, None, None), (9, None, None, None, None)]
    rows += [(i, "Nothing to hide here", None, None, None) for i in range(10, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, pattern string, words string")
    got = personal_data.remove_personal_data(docs)
    assert got.columns == docs.columns
    clean = sorted(((r.doc_id, r.text, r.pattern) for r in got.where("doc_id < 10 or doc_id is null").collect()), key=str)
    assert clean == sorted([
        (0, "<TERM> writes <EMAIL>", "own"), (0, "<TERM> writes <EMAIL>", "own"), (1, "<TERM> reads <EMAIL>", "own"),
        (2, "<TERM> calls <EMAIL>", "own"), (None, "", None), (9, None, None),
    ], key=str)
    assert personal_data.remove_personal_data(docs.where("false")).count() == 0


def test_words_far_from_rare_values_are_weighed(spark):
    # Invented names and addresses. Every address stands in one text only; the mail domain recurs.
    filler = " and so on" * 30
    rows = [(i, f"Kim {w}{filler} u{i}@firm.example") for i, w in enumerate(["writes", "reads"])]
    rows += [(i, f"我是李小明。{filler} v{i}@haus.example") for i in (2, 3)]
    rows += [(4, f"Solo{filler} w@lone.example"), (5, f"Solo{filler} w@lone.example")]
    rows += [(i, f"我是人。 Nothing{filler} {i}") for i in range(10, 60)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    terms = {r.doc_id: [s.value for s in r.spans if s.kind == "term"] for r in found}
    assert terms == {i: ["Kim"] if i < 2 else ["李小明"] if i < 4 else [] for i, _ in rows}
