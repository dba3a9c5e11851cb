"""Which URLs to fetch or keep: listed rules decide first, and boosted trees the rest.

The trees learn from the URLs that the rules decide. They see the shape of a URL only:
lengths, depth, digits, entropy, parameters, and how the labelled URLs under the same
host ending fared. All steps are DataFrame expressions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "labels": "size(split(host, '[.]'))",
    "depth": "length(path) - length(replace(path, '/', ''))",
    "digits": "(length(url) - length(translate(url, '0123456789', ''))) / greatest(length(url), 1)",
    "hyphens": "length(host) - length(replace(host, '-', ''))",
    "parameters": "length(url) - length(replace(url, '=', ''))",
    "entropy": """aggregate(transform(array_distinct(split(url, '')), c -> (length(url) - length(replace(url, c, ''))) / greatest(length(url), 1)),
                  double(0), (a, p) -> a - if(p > 0, p * log2(p), 0))""",
}


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, PARTS, 1), UPPER, LOWER), F.regexp_extract(text, PARTS, 2)


def matching_rule(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    name = verdict = F
    for action, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        name, verdict = name.when(fits, rule), verdict.when(fits, action)
    return (F.lit(None).cast("string"),) * 2 if name is F else (name, verdict)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], max_labelled: int = 50_000) -> DataFrame:
    """Judge every row of ``pages(page_id, url)`` as ``allow`` or ``block``.

    ``rules`` are ``(verdict, host/path)`` pairs; each holds for its host and all subdomains
    where the path starts like the rule's, and the longest wins. URLs without a rule get the
    verdict of trees fitted on about ``max_labelled`` of the URLs with one, chosen by hash.
    If those all have the same verdict it holds for the rest too, and without any, or for an
    empty table, the rest is allowed. Returns ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict`` and ``block_probability`` (null where a rule decided). A null or malformed
    URL has an empty host and path. Repeated rows are judged alike; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    rule, decided = matching_rule(rules)
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.select("*", rule.alias("rule"), decided.alias("decided"), F.substring_index("host", ".", -1).alias("ending"))
    counts = dict(rows.where("rule is not null").groupBy("decided").count().collect())
    columns = ["page_id", "host", "path", "rule"]
    if len(counts) < 2:
        rest = next(iter(counts), "allow")
        return rows.select(*columns, F.coalesce("decided", F.lit(rest)).alias("verdict"), F.lit(None).cast("double").alias("block_probability"))

    blocked = F.when(F.col("decided") == "block", 1.0).when(F.col("decided") == "allow", 0.0)
    endings = rows.where("rule is not null").groupBy("ending").agg(((F.sum(blocked) + 1) / (F.count("*") + 2)).alias("ending_blocked"), F.log1p(F.count("*")).alias("ending_seen"))
    shaped = rows.join(endings, "ending", "left").select(
        *columns, "decided", "url", blocked.alias("label"),
        F.coalesce("ending_blocked", F.lit(0.5)).alias("ending_blocked"), F.coalesce("ending_seen", F.lit(0.0)).alias("ending_seen"),
        *[F.expr(f"double({e})").alias(f) for f, e in FEATURES.items()],
    )
    vectors = VectorAssembler(inputCols=[*FEATURES, "ending_blocked", "ending_seen"], outputCol="features").transform(shaped)
    share = min(1.0, max_labelled / sum(counts.values()))
    sample = vectors.where(F.col("label").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000)))
    if sample.select("label").distinct().count() < 2:
        sample = vectors.where("label is not null")
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(sample.select("features", "label"))
    scored = model.transform(vectors)
    probability = F.when(F.col("rule").isNull(), vector_to_array("probability")[1])
    verdict = F.coalesce("decided", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return scored.select(*columns, verdict.alias("verdict"), probability.alias("block_probability"))
