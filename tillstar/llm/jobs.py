"""One entry point for each job over a folder of training-data tables.

Each function takes the session and the folder that holds ``documents.parquet`` and its
companion tables, and returns the job's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import licences, packing, passages, personal_data, pieces, quality, simhash, toxicity, urls, vector_search

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, with the sentences that caused it.

    A third of the documents, told by a checksum of their id, is held out: their labels are
    never read, so they measure the model.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "offending")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens, with a checksum of their ids.

    ``tokenizers`` is the folder of tokenizer files, ``TOKENIZER_DIR`` by default.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(_table(spark, folder, "documents"), file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents already have, and a checksum of the rest."""
    rest = passages.repeated_passages(_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule verdict and probability of good quality of every document."""
    return quality.judge(_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    count = "cast(size(filter(spans, x -> x.kind = '{}')) as long) AS n_{}"
    listed = "array_join(transform({}, x -> concat(x.kind, ':', x.start, ':', x.stop)), ',')"
    base = listed.format("filter(spans, x -> x.kind <> 'term')")
    return found.selectExpr("doc_id", *[count.format(k, k) for k in personal_data.PATTERNS], f"sha2({base}, 256) AS base_sha256", f"{listed.format('spans')} AS spans")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block every page's URL, and the rule that says so, if any."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    rows = _table(spark, folder, "embeddings").withColumn("embedding", vector_search.scaled("embedding", 1024))
    return vector_search.top_products(rows.where("vec_id % 100 = 0"), rows, 10)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and checksum of every document's piece ids, with the length of the decoded text.

    ``tokenizers`` is the folder of tokenizer files, ``TOKENIZER_DIR`` by default.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode_documents(_table(spark, folder, "documents"), file)
    checked = pieces.with_decoded(encoded, file)
    return checked.select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), F.xxhash64("ids").alias("ids_hash"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document: plain mentions with their places, and all that notices tell."""
    found = licences.scan_licences(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("mentioned", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
