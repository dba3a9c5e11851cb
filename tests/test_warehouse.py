"""Warehouses that outlive their session: opened again, loaded again, cut short and reset."""

from __future__ import annotations

import subprocess
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.feeds import GOLDEN_CUSTOMERS, GOLDEN_LINES, GOLDEN_PRODUCTS, transaction_rows, write_feeds
from tillstar.plans import batch_load
from tillstar.schema import STAGED_TRANSACTION_COLUMNS
from tillstar.session import apply_recommended_conf
from tillstar.sources import warehouse as stored
from tillstar.sources.feeds import Feeds, fingerprint, read_feeds
from tillstar.sources.warehouse import Warehouse

ANOTHER_PROCESS = """
import sys
from tillstar.plans.batch_load import open_or_load
from tillstar.session import local_session
from tillstar.sources.feeds import read_feeds
spark = local_session(cores=2, shuffle_partitions=2)
warehouse, loaded = open_or_load(spark, read_feeds(spark, sys.argv[1]), sys.argv[2], "kept")
print("loaded", loaded, warehouse.table("sales").count())
"""


@pytest.fixture
def feeds(spark):
    return read_feeds(spark, write_feeds(spark, GOLDEN_CUSTOMERS, GOLDEN_PRODUCTS, transaction_rows(GOLDEN_LINES)))


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="tillstar-warehouse-")


def fewer(feeds: Feeds) -> Feeds:
    return Feeds(feeds.customers, feeds.products, feeds.transactions.where("order_id <> 5"))


def small(spark, root, name, source):
    """A warehouse of two small tables and a view, marked as a finished load."""
    warehouse = Warehouse.new(spark, root, name)
    warehouse.write("stores", spark.createDataFrame([(1, "North"), (2, "South")], "store_id bigint, store_name string"))
    warehouse.write("notes", spark.range(3))
    warehouse.replace_view("all_stores", f"SELECT * FROM {name}.stores")
    warehouse.mark(source)
    return warehouse


def test_reset_leaves_eight_empty_tables(spark, root):
    small(spark, root, "cleared", "feeds")
    files = spark.table("cleared.stores").inputFiles()
    spark.sql("CREATE TABLE cleared.more USING parquet AS SELECT 1 AS n")
    for _ in range(2):
        listing = batch_load.reset_warehouse(spark, root, "cleared").collect()
        assert len(listing) == 34 and {r.row_count for r in listing} == {0}
        assert {t.name for t in spark.catalog.listTables("cleared") if not t.isTemporary} == {r.table_name for r in listing}
    assert not Path(files[0].removeprefix("file://")).exists()
    assert Warehouse.stored(spark, root, "cleared", "feeds") is None


def test_files_of_other_processes_are_never_deleted(spark, root, monkeypatch):
    warehouse = small(spark, root, "elsewhere", "feeds")
    files = warehouse.table("stores").inputFiles()
    # As if another process had made all of it.
    monkeypatch.delitem(stored._CREATED, "elsewhere")
    monkeypatch.delitem(stored._FOLDERS, f"{root}/elsewhere")
    spark.sql("CREATE TABLE elsewhere.managed USING parquet AS SELECT 1 AS n")
    with pytest.raises(RuntimeError, match="managed"):
        Warehouse.reset(spark, root, "elsewhere")
    spark.sql("DROP TABLE elsewhere.managed")
    assert Warehouse.reset(spark, root, "elsewhere").declare_tables().count() == 34
    assert Path(files[0].removeprefix("file://")).exists()


def test_borrowed_tables_take_no_rows(spark, root):
    lender, borrower = small(spark, root, "lender", "feeds"), Warehouse.new(spark, root, "borrower")
    borrower.borrow(lender, ["stores"])
    with pytest.raises(ValueError):
        borrower.append("stores", lender.table("stores"))
    borrower.write("stores", borrower.table("stores").where("store_id = 1"))
    assert (lender.table("stores").count(), borrower.table("stores").count()) == (2, 1)


def test_a_load_with_rows_appended_is_not_opened_again(spark, root):
    warehouse = small(spark, root, "grown", "feeds")
    warehouse.write("notes", spark.range(2))
    warehouse.append("notes", spark.range(1))
    assert Warehouse.stored(spark, root, "grown", "feeds").table("notes").count() == 3
    warehouse = small(spark, root, "grown", "feeds")
    warehouse.append("notes", spark.range(1))
    assert Warehouse.stored(spark, root, "grown", "feeds") is None


def test_fingerprints_tell_rows_not_their_order(spark, feeds):
    same = Feeds(feeds.customers.orderBy("customer_name"), feeds.products, feeds.transactions.repartition(3))
    twice = Feeds(feeds.customers.union(feeds.customers), feeds.products, feeds.transactions)
    swapped = Feeds(feeds.customers.selectExpr("customer_id", "gender AS customer_name", "customer_name AS gender"), feeds.products, feeds.transactions)
    assert fingerprint(same) == fingerprint(feeds)
    assert len({fingerprint(f) for f in (feeds, twice, swapped, fewer(feeds))}) == 4


def test_staged_transactions_are_stored_once(spark, root, feeds):
    warehouse = batch_load.warehouse_batch_load(spark, feeds, root, "once")
    staged, lines = warehouse.table("staging_transactions"), warehouse.table("transaction_lines")
    assert staged.columns == STAGED_TRANSACTION_COLUMNS
    assert sorted(staged.inputFiles()) == sorted(lines.inputFiles())
    assert sorted(staged.collect(), key=str) == sorted(lines.select(*staged.columns).collect(), key=str)
    with pytest.raises(ValueError, match="shares its files"):
        warehouse.append("staging_transactions", staged)


def test_checks_build_the_fact_of_doubtful_products_only(spark, root, feeds):
    unknown = feeds.transactions.withColumn("product_id", F.when(F.col("order_id") == 5, 99).otherwise(F.col("product_id")))
    warehouse = batch_load.warehouse_batch_load(spark, Feeds(feeds.customers, feeds.products, unknown), root, "doubtful")
    assert [r.product_id for r in warehouse.table("products_in_doubt").collect()] == [99]
    assert [tuple(r) for r in warehouse.table("check_foreign_keys").collect()] == [("sales.product_id", 99, 1)]


def test_shuffle_files_go_once_a_table_is_written(spark, root):
    apply_recommended_conf(spark)
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = manager.getAllFiles().size()
    warehouse = Warehouse.new(spark, root, "tidy")
    table = warehouse.write("numbers", spark.range(1000).repartition(4, "id"))
    assert manager.getAllFiles().size() <= before
    assert table.count() == 1000


def test_a_load_leaves_only_its_tables_on_disk(spark, root, feeds):
    warehouse = batch_load.warehouse_batch_load(spark, feeds, root, "lean")
    assert not list(Path(warehouse.folder).glob("distinct_transactions*"))
    assert list(Path(warehouse.folder).glob("screened_transactions*"))
