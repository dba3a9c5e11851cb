"""The three landed feeds and their staging forms.

Staging trims and types the raw text but removes nothing: every delivered customer and
product row is kept, and transaction lines are only reduced to one row per landed line
(a line that landed twice is an exact copy of itself).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.cleansing import parse_order_date, trim_to_null
from tillstar.schema import LINE_KEY, STAGED_TRANSACTION_COLUMNS

# Lines of one file, and order ids, that go to the same task when copies are removed.
LINES_TOGETHER = 100_000
ORDERS_TOGETHER = 1_000_000

FEED_TABLES = ("customer_feed", "product_feed", "transaction_feed")


@dataclass(frozen=True)
class Feeds:
    customers: DataFrame
    products: DataFrame
    transactions: DataFrame


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """One landed feed table stored as Parquet under ``feeds_dir``."""
    return spark.read.parquet(f"{feeds_dir.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, feeds_dir: str) -> Feeds:
    """The customer, product and transaction feeds under ``feeds_dir``."""
    return Feeds(
        customers=read_feed(spark, feeds_dir, "customer_feed"),
        products=read_feed(spark, feeds_dir, "product_feed"),
        transactions=read_feed(spark, feeds_dir, "transaction_feed"),
    )


def feed_state(spark: SparkSession, feeds_dir: str) -> tuple:
    """Size, number of files and time of change of every feed, told by its folder alone."""
    state = []
    for name in FEED_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{feeds_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        total = files.getContentSummary(path)
        state.append((total.getLength(), total.getFileCount(), files.getFileStatus(path).getModificationTime()))
    return tuple(state)


def fingerprint(feeds: Feeds) -> str:
    """A checksum of all rows of the feeds, the same whatever their order and files.

    Two sums of row hashes tell repeated rows apart from missing ones. Columns count with their
    names, and a null differs from a missing value beside it.
    """
    parts = []
    for table in (feeds.customers, feeds.products, feeds.transactions):
        columns = sorted(table.columns)
        cells = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
        sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)")) for seed in (1, 2)]
        parts.append([columns, *table.agg(F.count("*"), *sums).first()])
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def stage_customers(customer_feed: DataFrame) -> DataFrame:
    """Staging customers: the delivered rows, untrimmed (names pass through as typed)."""
    return customer_feed.select("customer_id", "customer_name", "gender")


def stage_products(product_feed: DataFrame) -> DataFrame:
    """Staging products: every text field space-trimmed, empty text as NULL; price stays text."""
    return product_feed.select(
        "product_id",
        trim_to_null("product_name").alias("product_name"),
        trim_to_null("product_price").alias("product_price"),
        "supplier_id",
        trim_to_null("supplier_name").alias("supplier_name"),
        "store_id",
        trim_to_null("store_name").alias("store_name"),
    )


def parse_transaction_lines(transaction_feed: DataFrame) -> DataFrame:
    """Type the landed lines: the sale time is parsed strictly, the sixth field is dropped.

    Keeps the line key (``feed_file``, ``line_no``) and ``received_at``.
    """
    return transaction_feed.select(
        "order_id",
        parse_order_date("order_date").alias("order_date"),
        "product_id",
        "quantity",
        "customer_id",
        *LINE_KEY,
        "received_at",
    )


def stage_transaction_lines(transaction_feed: DataFrame) -> DataFrame:
    """One parsed row per landed line: each (feed_file, line_no) once.

    Lines that landed twice are identical in every column, so removing exact copies
    gives one row per line, also without the sixth field, whose long notes are not shuffled. ``distinct`` groups on the columns themselves and runs as a
    hash aggregate; keeping the first row per key would need a slower sort aggregate
    for the text columns. Neighbouring lines of a file stay together, as they compress well.
    """
    stretch = F.floor(F.col("line_no") / F.lit(LINES_TOGETHER))
    lines = transaction_feed.drop("extra").withColumn("_stretch", stretch).repartition("feed_file", "_stretch")
    return parse_transaction_lines(lines.distinct())


def staged_rows(transaction_lines: DataFrame) -> DataFrame:
    """Distinct staged transactions: lines identical in the five staged columns count once.

    Orders of one day stay together, as they compress well. Ranges of order ids part a very common day or
    the rows without a date.
    """
    rows = transaction_lines.select(*STAGED_TRANSACTION_COLUMNS)
    near = {"_day": F.to_date("order_date"), "_range": F.floor(F.col("order_id") / F.lit(ORDERS_TOGETHER))}
    return rows.withColumns(near).repartition(*near).distinct().drop(*near)
