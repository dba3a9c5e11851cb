"""Resent orders merged into the stored fact as corrections."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.feeds import T0, transaction_rows
from tests.oracle import run_sql, same_rows
from tillstar import jobs
from tillstar.plans import corrections
from tillstar.plans.load_sql import SALES_CORRECTIONS_SQL
from tillstar.schema import TRANSACTION_FEED
from tillstar.sources.feeds import parse_transaction_lines
from tillstar.sources.warehouse import Warehouse


@pytest.fixture
def shop(spark):
    """A warehouse with three customers and two products; names made up for the test."""
    warehouse = Warehouse.new(spark, tempfile.mkdtemp(prefix="tillstar-corrections-"), "corrections_test")
    warehouse.write("customers", spark.createDataFrame([(i, f"Cust {i}", "Male") for i in (1, 2, 3)], "customer_id bigint, customer_name string, gender string"))
    products = spark.createDataFrame([(10, 1, "2.50"), (20, 2, "4.00")], "product_id bigint, store_id bigint, product_price string")
    warehouse.write("products", products.withColumn("product_price", F.col("product_price").cast("decimal(10,2)")))
    return warehouse


def lines(spark, rows, file="f1", hour=0):
    at = [T0.replace(hour=hour)] * len(rows)
    return parse_transaction_lines(spark.createDataFrame(transaction_rows([(*r, "x") for r in rows], feed_file=file, received=at), TRANSACTION_FEED))


def test_the_last_valid_version_stands(spark, shop):
    day = "2020-01-02 10:00:00"
    first = lines(spark, [(1, day, 10, 1, 1), (1, day, 10, 2, 1), (2, day, 10, 1, 1), (3, day, 99, 1, 1), (None, day, 10, 1, 1), (5_000_001, day, None, 7, 2)], "f1", 1)
    later = lines(spark, [(1, "2020-02-30 10:00:00", 10, 9, 1), (2, day, 20, 3, 2), (2, day, 20, None, 2), (3, day, 10, 10**8, 1)], "f2", 2)
    expected = {1: (2, "5.00"), 2: (3, "12.00"), 5_000_001: (7, "0.00")}
    for batch in (later, first, later):
        corrections.merge_lines(shop, batch)
    got = {r.order_id: (r.quantity, str(r.total_sale)) for r in corrections.corrected_sales(shop).collect()}
    assert got == expected


def test_only_touched_ranges_are_written_again(spark, shop, monkeypatch):
    day = "2020-01-02 10:00:00"
    corrections.merge_lines(shop, lines(spark, [(i, day, 10, 1, 1) for i in range(50)]), width=10)
    corrections.merge_lines(shop, lines(spark, [(12, day, 10, 5, 1), (49, day, 10, 6, 1)], "f2", 3), width=10)
    written = shop.table(corrections.FACT).groupBy("merge").agg(F.sort_array(F.collect_set("order_range")).alias("ranges")).orderBy("merge").collect()
    assert [r.ranges for r in written] == [[0, 1, 2, 3, 4], [1, 4]]
    before = sorted(map(tuple, corrections.corrected_sales(shop).collect()))
    assert len(before) == 50 and sum(r[5] for r in before) == 48 + 11
    # A merge that stops before its ranges are recorded changes nothing.
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(corrections, "_record", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            corrections.merge_lines(shop, lines(spark, [(12, day, 10, 9, 1)], "f3", 4), width=10)
    assert shop.table(corrections.FACT).select("merge").distinct().count() == 3
    assert sorted(map(tuple, corrections.corrected_sales(shop).collect())) == before


def test_files_in_any_order_match_sql(spark, odd_dir):
    warehouse = jobs.copy_of_star(spark, odd_dir, "correctionstest")
    parsed = warehouse.table("transaction_lines").withColumn("part", F.pmod(F.xxhash64("feed_file"), F.lit(3))).persist()
    parts = [0, 1, 2, 1]
    random.Random(2).shuffle(parts)
    for part in parts:
        corrections.merge_lines(warehouse, parsed.where(F.col("part") == part).drop("part"))
    parsed.unpersist()
    ok, why = same_rows(corrections.corrected_sales(warehouse).collect(), run_sql(odd_dir, SALES_CORRECTIONS_SQL))
    assert ok, why
