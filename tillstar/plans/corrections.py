"""A sales fact that takes resent orders as corrections.

Lines with the same order id are versions of one order; the valid line that arrived last stands. Every
batch of files is merged into the stored fact: only the ranges of order ids that it touches are read and
written again. A merged range goes into a partition of its own, and one row per range, written after all
of them, says which partition holds it from now on. A merge that was cut short therefore changes nothing,
and as the latest version is the same in whatever order versions meet, files may be merged in any order
and more than once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.cleansing import money_overflows
from tillstar.operators.facts import sale_total
from tillstar.schema import LINE_KEY, SALES_COLUMNS
from tillstar.sources.warehouse import Warehouse

FACT = "corrected_sales"
RANGES = "corrected_ranges"
VERSION = ["received_at", *LINE_KEY]

FACT_COLUMNS = (
    "order_id bigint, order_date timestamp_ntz, customer_id bigint, product_id bigint, store_id bigint, quantity int, "
    "total_sale decimal(10,2), received_at timestamp_ntz, feed_file string, line_no int, merge bigint, order_range bigint"
)


def valid_versions(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The parsed lines that may stand for their order, with store and total.

    Order id, date and quantity are there, the customer is known, the product is known or null, and the
    total fits its column.
    """
    known = products.select("product_id", "store_id", "product_price", F.lit(True).alias("_known"))
    sold = (
        lines.where("order_id is not null and order_date is not null and quantity is not null")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .join(known, "product_id", "left")
        .withColumn("amount", F.col("quantity") * F.col("product_price"))
    )
    fits = (F.col("product_id").isNull() | F.col("_known")) & ~F.coalesce(money_overflows("amount"), F.lit(False))
    return sold.where(fits).withColumn("total_sale", sale_total()).select(*SALES_COLUMNS, *VERSION)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per order: the version received last, then the one of the last file and line.

    A maximum with partial aggregation, so an order with very many versions is no burden.
    """
    rest = [c for c in versions.columns if c not in ("order_id", *VERSION)]
    last = F.max(F.struct(*VERSION, *rest)).alias("last")
    return versions.groupBy("order_id").agg(last).select("order_id", "last.*").select(*versions.columns)


def _tables(warehouse: Warehouse) -> None:
    if not warehouse.has(FACT):
        warehouse.create_partitioned(FACT, FACT_COLUMNS, ["merge", "order_range"])
        warehouse.create_partitioned(RANGES, "order_range bigint, merge bigint", ["merge"])


def _stored(warehouse: Warehouse) -> DataFrame:
    """The fact's rows in force, read from the partitions that hold each range now."""
    now = warehouse.table(RANGES).groupBy("order_range").agg(F.max("merge").alias("merge"))
    return warehouse.table(FACT).join(now, ["merge", "order_range"], "left_semi")


def corrected_sales(warehouse: Warehouse) -> DataFrame:
    """One row per order, as its last valid line has it."""
    return _stored(warehouse).select(*SALES_COLUMNS, "received_at")


def _record(warehouse: Warehouse, touched: DataFrame, number: int) -> None:
    """From now on the partitions of merge ``number`` hold the touched ranges."""
    warehouse.spark.sql(f"INSERT INTO {warehouse.name(RANGES)} PARTITION (merge = {number}) SELECT * FROM {{touched}}", touched=touched.coalesce(1))


def merge_lines(warehouse: Warehouse, lines: DataFrame, width: int = 1_000_000) -> None:
    """Merge parsed transaction ``lines`` into the fact, in ranges of ``width`` order ids.

    The warehouse must have the kept customers and products. ``width`` must stay the same for all merges.
    """
    _tables(warehouse)
    versions = latest_versions(valid_versions(lines, warehouse.table("customers"), warehouse.table("products")))
    arrived = versions.withColumn("order_range", F.floor(F.col("order_id") / width).cast("bigint")).checkpoint()
    touched = arrived.select("order_range").distinct()
    # Running ids give one number for each ``width`` of them.
    ranges = [r.order_range for r in touched.collect()]
    before = _stored(warehouse).where(F.col("order_range").isin(ranges)).select(*arrived.columns)
    number = time.time_ns()
    merged = latest_versions(before.union(arrived)).repartition("order_range").select(*SALES_COLUMNS, *VERSION, "order_range")
    warehouse.spark.sql(f"INSERT INTO {warehouse.name(FACT)} PARTITION (merge = {number}, order_range) SELECT * FROM {{merged}}", merged=merged)
    _record(warehouse, touched, number)
