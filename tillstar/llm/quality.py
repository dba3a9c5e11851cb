"""Quality of documents by weak supervision: imprecise rules vote, and their agreement over
all documents tells how far each can be trusted.

Every rule votes good, bad or abstains. Expectation-maximisation estimates from the counts
of vote patterns how often each rule votes which way on good and on bad documents, and a
document is kept by the posterior probability that its votes give. Documents that fail the
basic limits need no vote and are left out of the estimate. Everything that touches
documents is a DataFrame expression; the driver only sees one count per vote pattern.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import shared_folder

BLANKS = " \t\n\x0b\f\r"
WORDS = r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"
# Words inside three-word windows that the text has twice or more: windows are sorted by hash,
# those with an equal neighbour are kept, and each covers the words up to the next one's start.
REPEATED = """
coalesce(transform(array(words), w -> if(size(w) < 4, 0L,
  transform(array(array_sort(transform(slice(w, 1, size(w) - 2), (x, i) -> struct(xxhash64(x, get(w, i + 1), get(w, i + 2)) AS h, i AS i)))), s ->
    transform(array(array_sort(transform(filter(s, (x, i) -> x.h <=> get(s, i - 1).h OR x.h <=> get(s, i + 1).h), x -> x.i))), p ->
      aggregate(transform(p, (x, i) -> least(3, coalesce(get(p, i + 1) - x, 3))), 0L, (a, b) -> a + b))[0])[0]))[0], 0L)
"""
LINES = r"filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"


def _count(characters: str) -> Column:
    """How many characters of ``text`` are among these."""
    return (F.length("text") - F.length(F.translate("text", characters, ""))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every row of ``docs(doc_id, text)``."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.select(
        "doc_id",
        F.expr(f"transform(array({WORDS}), words -> struct(size(words) AS n, {REPEATED} AS repeated))[0]").alias("w"),
        F.expr(f"transform(array({LINES}), x -> struct(size(x) AS n, size(x) - size(array_distinct(x)) AS again))[0]").alias("l"),
        F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        _count("#*$%&|<>").alias("n_symbols"),
        _count("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("capitals"),
        _count("0123456789").alias("digits"),
        _count("!").alias("shouts"),
        _count(".?!").alias("stops"),
    ).select(
        "doc_id",
        F.col("w.n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("l.again").cast("long").alias("n_dup_lines"),
        F.col("w.repeated").alias("n_repeat_words"),
        F.col("l.n").cast("long").alias("n_lines"),
        "capitals", "digits", "shouts", "stops",
    )


# Each rule: its name, when it votes bad, and when it votes good; otherwise it abstains.
# Detectors of one kind of junk say nothing about texts without it, so they never vote good.
RULES = [
    ("symbols", "10 * n_symbols > n_words", "false"),
    ("capitals", "4 * capitals > word_chars", "false"),
    ("shouting", "10 * shouts > n_words", "false"),
    ("repetition", "10 * n_repeat_words > 3 * n_words or 2 * n_dup_lines > n_lines", "false"),
    ("word length", "word_chars < 3 * n_words or word_chars > 12 * n_words", "word_chars between 4 * n_words and 9 * n_words"),
    ("digits", "5 * digits > word_chars", "false"),
    ("sentences", "40 * stops < n_words or 2 * stops > n_words", "25 * stops >= n_words and 4 * stops <= n_words"),
]


# Documents that each estimate starts from, by vote and class (1 good): rules seldom accuse
# good texts. They keep the classes apart where a small corpus has little junk.
EXPECTED = {(1, 1): 1.0, (0, 1): 1.0, (-1, 1): 0.1, (1, 0): 1.0, (0, 0): 1.0, (-1, 0): 3.0}


def estimate(patterns: list[tuple[tuple[int, ...], int]], rules: int, rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good document, and for each rule what each vote adds to them.

    ``patterns`` are votes (1 good, -1 bad, 0 abstains) with their numbers of documents.
    The first guess trusts every bad vote; each round re-estimates how often the rules vote
    which way on good and on bad documents, and from that how likely each pattern is good.
    """
    total = sum(n for _, n in patterns)
    if not total:
        return 0.0, [{1: 0.0, -1: 0.0, 0: 0.0}] * rules
    good = [0.05 if -1 in votes else 0.95 for votes, _ in patterns]
    prior, adds = 0.0, []
    for _ in range(rounds):
        share = (sum(g * n for g, (_, n) in zip(good, patterns)) + 1) / (total + 2)
        prior, adds = log(share / (1 - share)), []
        for r in range(rules):
            seen = dict(EXPECTED)
            for g, (votes, n) in zip(good, patterns):
                seen[votes[r], 1] += g * n
                seen[votes[r], 0] += (1 - g) * n
            size = {y: sum(seen[v, y] for v in (1, 0, -1)) for y in (0, 1)}
            adds.append({v: log(seen[v, 1] / size[1]) - log(seen[v, 0] / size[0]) for v in (1, 0, -1)})
        odds = [prior + sum(a[v] for a, v in zip(adds, votes)) for votes, _ in patterns]
        good = [1 / (1 + exp(-max(-30.0, min(30.0, x)))) for x in odds]
    return prior, adds


def judge(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Measure and judge every row of ``docs(doc_id, text)``.

    Returns the counts, ``base_failed`` (fewer than 50 words, or over half of the words in
    repeated three-word windows), ``probability`` of good quality and ``kept``. A null text
    has no words and fails. Repeated rows are judged alike; other columns are ignored.
    """
    shared_folder(docs.sparkSession)
    votes = [F.expr(f"case when {bad} then -1 when {good} then 1 else 0 end").alias(f"v{i}") for i, (_, bad, good) in enumerate(RULES)]
    measured = measure(docs).select("*", *votes).checkpoint()
    names = [f"v{i}" for i in range(len(RULES))]
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    counts = measured.where(~failed).groupBy(*names).count().orderBy(*names).collect()
    prior, adds = estimate([(tuple(row[:-1]), row[-1]) for row in counts], len(RULES))
    odds = F.lit(prior)
    for name, add in zip(names, adds):
        odds = odds + F.when(F.col(name) == 1, add[1]).when(F.col(name) == -1, add[-1]).otherwise(add[0])
    probability = 1 / (1 + F.exp(-odds))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (probability >= least_probability)).alias("kept"),
        probability.alias("probability"),
    )
