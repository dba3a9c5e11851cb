"""Personal data in documents: patterns find addresses and numbers, and co-occurrence over
the whole corpus finds the words that give them away.

A word in the same text as a protected value tells as much about it as their pointwise mutual
information, measured against the information of the value itself. How often the word comes
with the value is taken from the other texts that have the word, as a single meeting shows no
link. Most values stand in one text only, so the parts that they share with others, such as a
mail domain, are weighed like values. Words that tell more than a set share are spans of their own.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import shared_folder

# In this order spans with the same start are listed. Each pattern only starts where a run of
# its first characters starts or the last match ended, which finds the same matches as trying
# every character, in linear time; loops that cannot gain from giving back do not.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MUST_HAVE = {"email": "@", "ip": ".", "phone": "+"}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
# Every second digit from the right counts twice, less nine above nine.
LUHN = f"""length({DIGITS}) between 14 and 19 and aggregate(transform(sequence(1, greatest(1, length({DIGITS}))),
 i -> int(substr({DIGITS}, -i, 1)) * (2 - i % 2) - if(i % 2 = 0 and substr({DIGITS}, -i, 1) > '4', 9, 0)), 0, (a, b) -> a + b) % 10 = 0"""
VALID = {
    "email": "true",
    "ip": rf"x.value rlike '^{OCTET}(?:\\.{OCTET}){{3}}$'",
    "card": LUHN,
    "phone": f"length({DIGITS}) between 10 and 15",
}
# Thai and Lao, Burmese and Hangul letters, Khmer, kana, Han, Hangul, rarer Han; ranges are tested much faster than names of scripts.
UNSPACED = r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1100}-\x{11FF}\x{1780}-\x{17FF}\x{3041}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{AC00}-\x{D7AF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"
WORD = r"[\p{L}\p{M}]"
SPACED = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED[1:-1]}]]"
# A value, and what it shares with others: user name and mail domain, address ranges, number prefix.
PARTS = """transform(case x.kind
 when 'email' then array(lower(x.value), concat(substring_index(lower(x.value), '@', 1), '@'), substring_index(lower(x.value), '@', -1))
 when 'ip' then array(x.value, concat(substring_index(x.value, '.', 3), '.'), concat(substring_index(x.value, '.', 2), '.'))
 when 'card' then array({digits}, left({digits}, 6))
 else array({digits}, left({digits}, length({digits}) - 4)) end, p -> xxhash64(x.kind, p))""".format(digits=DIGITS)
NO_SPANS = "cast(array() as array<struct<start:int,stop:int,rank:int,kind:string,value:string>>)"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def matches(text: str, pattern: str, rank: int, kind: str) -> str:
    """SQL for the spans of all leftmost matches: what a split leaves tells where they are."""
    return f"""transform(array(struct(split({text}, {pattern}, -1) AS gaps, regexp_extract_all({text}, {pattern}, 0) AS found)), m -> aggregate(
 transform(m.found, (v, i) -> struct(length(m.gaps[i]) AS gap, v AS value)),
 struct(0 AS at, {NO_SPANS} AS found),
 (s, x) -> struct(s.at + x.gap + length(x.value) AS at,
   concat(s.found, array(struct(s.at + x.gap AS start, s.at + x.gap + length(x.value) AS stop, {rank} AS rank, '{kind}' AS kind, x.value AS value))) AS found),
 s -> s.found))[0]"""


def pattern_spans() -> Column:
    """Spans ``(start, stop, rank, kind, value)`` of every pattern in ``text``, in characters."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        likely = f"contains(text, '{MUST_HAVE[kind]}') and " if kind in MUST_HAVE else ""
        spans = f"filter({matches('text', _quoted(pattern), rank, kind)}, x -> {VALID[kind]})"
        found.append(f"case when {likely}text rlike {_quoted(pattern if kind != 'card' else '[0-9](?:[ -]?[0-9]){13}')} then {spans} else {NO_SPANS} end")
    return F.expr(f"concat({', '.join(found)})")


def _small(frame: DataFrame, rows: int = 100_000) -> DataFrame:
    """Broadcast a table of at most ``rows`` short rows; a larger one is joined by shuffling."""
    return F.broadcast(frame) if frame.count() <= rows else frame


def words_of(text: str) -> str:
    """SQL for the different words of ``text`` in lower case; every stretch of up to four letters
    counts as a word in scripts that put no spaces between words or join endings to names."""
    stretches = ", ".join(f"regexp_extract_all({text}, {_quoted(f'(?=({UNSPACED}{{{n}}}))')}, 1)" for n in range(1, 5))
    runs = lambda letter: f"regexp_extract_all(lower({text}), {_quoted(letter + '++')}, 0)"
    return f"array_distinct(case when {text} rlike {_quoted(UNSPACED)} then concat({runs(SPACED)}, {stretches}) else {runs(WORD)} end)"


def telling_words(found: DataFrame, docs: DataFrame, share: float) -> DataFrame:
    """``(h, words)``: for the hash of each text its words that disclose its protected values.

    ``found(text, spans)`` holds the patterns' spans of ``docs(text)``. All numbers are of
    different texts: each of n equal ones counts as an n-th.
    """
    hashes = docs.where("text is not null").groupBy(F.xxhash64("text").alias("h")).count().checkpoint()
    total = float(hashes.count())
    copies = _small(hashes.where("count > 1"), 1_000_000)
    weighed = lambda frame: frame.withColumn("h", F.xxhash64("text")).join(copies, "h", "left").withColumn("weight", 1 / F.coalesce("count", F.lit(1)))
    number = F.round(F.sum("weight"))
    near = (
        weighed(found.where("size(spans) > 0"))
        .select("h", "weight", F.expr(f"array_distinct(flatten(transform(spans, x -> {PARTS})))").alias("entities"), F.expr(words_of("text")).alias("words"))
        .checkpoint()
    )
    entities = near.select("weight", F.explode("entities").alias("entity")).groupBy("entity").agg(number.alias("n_entity")).where("n_entity > 1")
    together = near.select("h", "weight", "words", F.explode("entities").alias("entity")).select("h", "weight", "entity", F.explode("words").alias("word"))
    pairs = together.groupBy("entity", "word").agg(number.alias("n_both")).where("n_both > 1")
    # The outer form, as the plain one gets a filter that finds all words once more.
    spread = weighed(docs.where("text is not null")).select("weight", F.explode_outer(F.expr(words_of("text"))).alias("word")).groupBy("word").agg(number.alias("n_word")).where("n_word > 1")
    # Of the other texts with the word, how many have the value or part as well.
    information = F.log(F.lit(total) / F.col("n_entity"))
    told = F.log((F.col("n_both") - 1) / (F.col("n_word") - 1)) + information
    telling = pairs.join(entities, "entity").join(spread, "word").where((information > 0) & (told >= share * information)).select("entity", "word").checkpoint()
    return together.join(_small(telling), ["entity", "word"]).groupBy("h").agg(F.collect_set("word").alias("words"))


def find_personal_data(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """Add ``spans`` to every row of ``docs``, which needs ``text``.

    A span has ``start`` and ``stop`` in characters, ``rank`` and ``kind`` (email, ip, card,
    phone or term) and ``value``; spans are sorted by start and rank and may overlap. A term
    tells at least ``share`` of the information of a protected value in the same text, or of
    a part of it, and lies outside the patterns' spans. A null text has none. A column of
    ``docs`` that is called ``spans`` is replaced.
    """
    shared_folder(docs.sparkSession)
    found = docs.drop("spans").withColumn("spans", F.when(F.col("text").isNull(), F.expr(NO_SPANS)).otherwise(pattern_spans()))
    telling = telling_words(found.select("text", "spans"), docs.select("text"), share)
    # Longer words first, as the first alternative that fits is taken.
    one_of = lambda words: F.array_join(F.reverse(F.array_sort(F.transform(words, lambda w: F.struct(F.length(w).alias("n"), w.alias("w"))))).getField("w"), "|")
    spaced, unspaced = F.filter("words", lambda w: ~w.rlike(UNSPACED)), F.filter("words", lambda w: w.rlike(UNSPACED))
    # Stretches overlap: those that hold a shorter one say no more, and the others match letter by letter.
    shortest = F.filter(unspaced, lambda w: ~F.exists(unspaced, lambda v: (v != w) & F.contains(w, v)))
    each_letter = lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(
        F.lit("(?<="), F.substr(w, F.lit(1), i - 1), F.lit(")"), F.substr(w, i, F.lit(1)), F.lit("(?="), F.substr(w, i + 1), F.lit(")")))
    pattern = F.concat_ws(
        "|",
        F.when(F.size(spaced) > 0, F.concat(F.lit(rf"(?<!{SPACED})(?:"), one_of(spaced), F.lit(rf")(?!{SPACED})"))),
        F.when(F.size(unspaced) > 0, F.concat(F.lit("(?:"), F.array_join(F.flatten(F.transform(shortest, each_letter)), "|"), F.lit(")+"))),
    )
    terms = _small(telling.select(F.col("h").alias("id"), F.concat(F.lit("(?iu)(?:"), pattern, F.lit(")")).alias("pattern")).checkpoint())
    # Qualified names keep these columns apart from any that the caller's table has.
    rows = found.alias("found").join(terms.alias("terms"), F.xxhash64("found.text") == F.col("terms.id"), "left")
    outside = f"filter({matches('text', 'terms.pattern', len(PATTERNS), 'term')}, x -> not exists(spans, s -> s.start <= x.start and x.stop <= s.stop))"
    spans = f"case when terms.pattern is null or found.text is null then spans else concat(spans, {outside}) end"
    in_order = F.expr(f"array_sort({spans}, (a, b) -> case when a.start <> b.start then a.start - b.start else a.rank - b.rank end)")
    return rows.select(*[F.col(f"found.`{c}`") for c in docs.drop("spans").columns], in_order.alias("spans"))


def remove_personal_data(docs: DataFrame, **limits: float) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets; overlapping spans by one.

    A column of ``docs`` that is called ``spans`` is left out of the result.
    """
    found = find_personal_data(docs, **limits)
    text = F.expr("""case when size(spans) = 0 then text else aggregate(spans, struct(0 AS at, '' AS done),
      (s, x) -> case when x.start >= s.at then struct(x.stop AS at, concat(s.done, substr(text, s.at + 1, x.start - s.at), '<', upper(x.kind), '>') AS done)
                     else struct(greatest(s.at, x.stop) AS at, s.done AS done) end,
      s -> concat(s.done, substr(text, s.at + 1))) end""")
    return found.withColumn("text", text).drop("spans")
