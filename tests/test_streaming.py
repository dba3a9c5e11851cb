"""The streaming enrichment on small made-up landings: arrival order, repeats, late
lines, restarts, replayed batches and the rejects replay."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.feeds import GOLDEN_CUSTOMERS, GOLDEN_PRODUCTS, transaction_rows, write_feeds
from tillstar.plans import batch_load
from tillstar.schema import TRANSACTION_FEED
from tillstar.sources.feeds import read_feeds
from tillstar.streaming import replay, sales_stream, totals

T = dt.datetime(2021, 3, 1, 9, 0, 0)

# Made-up landed lines: (order_id, order_date, product_id, quantity, customer_id, extra).
FIRST_FILE = [
    (1, "2019-01-05 10:00:00", 10, 2, 1, "x"),
    (2, "2019-01-05 15:30:00", 10, 4, 1, "x"),
    (3, "2019-02-30 09:00:00", 20, 1, 1, "x"),  # impossible date
    (4, "2019-07-01 12:00:00", 20, None, 2, "x"),  # no quantity
    (None, "2019-07-01 12:00:00", 20, 1, 2, "x"),  # no order id
    (5, "2019-12-29 08:00:00", 999, 5, 2, "x"),  # unknown product
]
SECOND_FILE = [
    (2, "2019-01-06 15:30:00", 30, 9, 1, "resent"),  # repeat of a stored order
    (6, "2018-02-03 08:00:00", 10, 1, 2, "late"),  # a year-old sale arriving late
    (7, "2020-02-03 08:00:00", 30, 1, 2, "x"),
    (7, "2020-02-03 08:00:00", 30, 3, 2, "x"),  # same order again in the same batch
]


def _lines(rows, feed_file, minute0):
    at = [T + dt.timedelta(minutes=minute0 + i) for i in range(len(rows))]
    return transaction_rows(rows, feed_file=feed_file, received=at)


@pytest.fixture()
def warehouse(spark):
    lines = _lines(FIRST_FILE, "f1", 0) + _lines(SECOND_FILE, "f2", 100)
    feeds_dir = write_feeds(spark, GOLDEN_CUSTOMERS, GOLDEN_PRODUCTS, lines)
    root = tempfile.mkdtemp(prefix="tillstar-stream-")
    db = f"stream_{uuid.uuid4().hex[:8]}"
    wh = batch_load.warehouse_batch_load(spark, read_feeds(spark, feeds_dir), root, db, with_checks=False)
    return wh, lines, root


def land(spark, folder, rows):
    spark.createDataFrame(rows, TRANSACTION_FEED).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def run(spark, wh, landing, checkpoint, per_trigger=1):
    q = sales_stream.start_sales_stream(
        sales_stream.read_landed_lines(spark, landing, max_files_per_trigger=per_trigger), wh, checkpoint
    )
    q.awaitTermination()


def fact_by_order(wh):
    return {r["order_id"]: r for r in sales_stream.stream_fact(wh).collect()}


def test_decisions_and_restart(spark, warehouse):
    wh, lines, root = warehouse
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    land(spark, landing, lines[: len(FIRST_FILE)])
    run(spark, wh, landing, checkpoint)
    land(spark, landing, lines[len(FIRST_FILE) :])
    run(spark, wh, landing, checkpoint)  # restart from the same checkpoint

    fact = fact_by_order(wh)
    assert sorted(fact) == [1, 2, 6, 7]
    assert fact[2]["quantity"] == 4  # the earliest-arriving line of order 2 wins
    assert fact[7]["quantity"] == 1
    assert fact[6]["order_date"] == dt.datetime(2018, 2, 3, 8, 0)  # late lines are accepted
    reasons = {(r["feed_file"], r["line_no"]): r["reason"] for r in sales_stream.stream_rejects(wh).collect()}
    assert sorted(reasons.values()) == sorted(
        ["bad_order_date", "null_quantity", "null_order_id", "unmatched_product", "repeated_order", "repeated_order"]
    )
    counters = sales_stream.stream_counters(wh).collect()[0]
    assert (counters["total"], counters["joined"], counters["skipped"]) == (10, 4, 6)
    quarterly = {(r[0], r[1], r[2]): r[3] for r in sales_stream.stream_store_quarterly_sales(wh).collect()}
    assert sum(quarterly.values()) == sum(r["total_sale"] for r in fact.values() if r["store_name"])


def test_replayed_batch_changes_nothing(spark, warehouse):
    wh, lines, root = warehouse
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    land(spark, landing, lines)
    run(spark, wh, landing, checkpoint)
    before = sorted(tuple(r) for r in sales_stream.stream_fact(wh).collect())
    rejects_before = sorted(tuple(r) for r in sales_stream.stream_rejects(wh).collect())
    again = spark.createDataFrame(lines, TRANSACTION_FEED)
    sales_stream.process_batch(wh, again, sales_stream.stream_batch_label(0))
    assert sorted(tuple(r) for r in sales_stream.stream_fact(wh).collect()) == before
    assert sorted(tuple(r) for r in sales_stream.stream_rejects(wh).collect()) == rejects_before
    assert sales_stream.stream_counters(wh).collect()[0]["total"] == len(lines)


def test_replayed_batch_without_rows_leaves_none_behind(spark, warehouse):
    wh, lines, _ = warehouse
    sales_stream.prepare_tables(wh)
    label, one = sales_stream.stream_batch_label(0), spark.createDataFrame(lines[:1], TRANSACTION_FEED)
    sales_stream.process_batch(wh, one, label)
    assert sorted(fact_by_order(wh)) == [1]
    wh.write("products", wh.table("products").where("product_id <> 10").checkpoint())
    sales_stream.process_batch(wh, one, label)
    assert not fact_by_order(wh) and not wh.table(sales_stream.ORDER_INDEX).count()
    assert [r["reason"] for r in sales_stream.stream_rejects(wh).collect()] == ["unmatched_product"]
    assert not sales_stream.stream_store_quarterly_sales(wh).count()


def test_file_with_an_old_time_is_read_after_a_restart(spark, warehouse):
    wh, lines, root = warehouse
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    land(spark, landing, lines[: len(FIRST_FILE)])
    run(spark, wh, landing, checkpoint)
    seen = set(Path(landing).glob("*.parquet"))
    land(spark, landing, lines[len(FIRST_FILE) :])
    for file in set(Path(landing).glob("*.parquet")) - seen:
        os.utime(file, (time.time() - 10 * 86400,) * 2)
    run(spark, wh, landing, checkpoint)
    assert sorted(fact_by_order(wh)) == [1, 2, 6, 7]


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_replay_that_stopped_is_completed_by_the_next(spark, warehouse, monkeypatch, writes):
    wh, lines, _ = warehouse
    sales_stream.prepare_tables(wh)
    full = wh.table("products").checkpoint()
    wh.write("products", full.where("product_id <> 30"))
    sales_stream.process_batch(wh, spark.createDataFrame(lines, TRANSACTION_FEED), sales_stream.stream_batch_label(0))
    wh.write("products", full)
    done, write = [], sales_stream.write_batch

    def stopping(*args):
        if len(done) == writes:
            raise RuntimeError("stopped")
        done.append(args)
        write(*args)

    with monkeypatch.context() as patch:
        patch.setattr(sales_stream, "write_batch", stopping)
        patch.setattr(replay, "write_batch", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            replay.replay_unmatched(wh)
    replay.replay_unmatched(wh)
    resent = _lines([(7, "2020-02-03 08:00:00", 30, 5, 2, "resent")], "f3", 200)
    sales_stream.process_batch(wh, spark.createDataFrame(resent, TRANSACTION_FEED), sales_stream.stream_batch_label(1))
    fact = sales_stream.stream_fact(wh).collect()
    assert sorted(r["order_id"] for r in fact) == [1, 2, 6, 7]
    totals = sales_stream.stream_store_quarterly_sales(wh).collect()
    assert sum(r["total_sales"] for r in totals) == sum(r["total_sale"] for r in fact if r["store_name"])


def test_grouping_into_batches_does_not_matter(spark, warehouse):
    wh, lines, root = warehouse
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    land(spark, landing, lines[: len(FIRST_FILE)])
    land(spark, landing, lines[len(FIRST_FILE) :])
    run(spark, wh, landing, checkpoint, per_trigger=10)
    assert sorted(fact_by_order(wh)) == [1, 2, 6, 7]
    assert fact_by_order(wh)[2]["quantity"] == 4


def test_replay_after_master_update(spark, warehouse):
    wh, lines, root = warehouse
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    full = wh.table("products").checkpoint()
    wh.write("products", full.where(F.col("product_id") != 30))
    land(spark, landing, lines)
    run(spark, wh, landing, checkpoint)
    assert 7 not in fact_by_order(wh)
    wh.write("products", full)
    replay.replay_unmatched(wh)
    fact = fact_by_order(wh)
    assert sorted(fact) == [1, 2, 6, 7] and fact[7]["quantity"] == 1
    assert fact[2]["quantity"] == 4  # stored rows never change
    once = sorted(tuple(r) for r in sales_stream.stream_fact(wh).collect())
    replay.replay_unmatched(wh)
    assert sorted(tuple(r) for r in sales_stream.stream_fact(wh).collect()) == once
    open_reasons = sorted(r["reason"] for r in sales_stream.stream_rejects(wh).collect())
    assert "unmatched_product" in open_reasons  # product 999 is still unknown
    still_open = {(r["feed_file"], r["line_no"]) for r in sales_stream.stream_rejects(wh).collect()}
    assert ("f2", 4) not in still_open  # moved into the fact
    assert ("f2", 5) in still_open and ("f2", 2) in still_open  # later lines of stored orders stay


def test_totals_survive_restarts_and_replays(spark, warehouse):
    wh, lines, root = warehouse
    sales_stream.prepare_tables(wh)
    first, second = (spark.createDataFrame(part, TRANSACTION_FEED) for part in (lines[: len(FIRST_FILE)], lines[len(FIRST_FILE) :]))

    def update(before=None):
        totals.settle(wh, before)
        totals.start_totals_stream(wh, f"{root}/totals").awaitTermination()
        return {tuple(r)[:3]: r.total_sales for r in totals.store_totals(wh).collect()}

    products = wh.table("products")
    sales_stream.process_batch(wh, first, sales_stream.stream_batch_label(0))
    # The first batch may still run again, here with other products, so it does not count yet.
    assert update(before=sales_stream.stream_batch_label(0)) == {}
    wh.write("products", products.where("product_id <> 10"))
    sales_stream.process_batch(wh, first, sales_stream.stream_batch_label(0))
    wh.write("products", products)
    sales_stream.process_batch(wh, second, sales_stream.stream_batch_label(1))
    stored = sales_stream.quarterly_totals(sales_stream.stream_fact(wh)).collect()
    expected = {tuple(r)[:3]: r.total_sales for r in stored}
    assert update() == update() == expected and expected


def test_lookups_read_only_the_days_and_ranges_of_the_batch(spark, warehouse):
    wh, lines, _ = warehouse
    sales_stream.prepare_tables(wh)
    for day in range(5):
        rows = [(*r[:8], r[8] + dt.timedelta(days=day)) for r in _lines([(day * 10**6 + 1, "2019-01-05 10:00:00", 10, 2, 1, "x")], f"f{day}", 0)]
        sales_stream.process_batch(wh, spark.createDataFrame(rows, TRANSACTION_FEED), sales_stream.stream_batch_label(day))
    days, ranges = sales_stream.touched_parts(spark.createDataFrame(rows, TRANSACTION_FEED))
    for lookup in (sales_stream.decided_lines(wh, days, "none"), sales_stream.stored_order_ids(wh, ranges, "none")):
        assert lookup.count() == 1
        scan = lookup._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(batch" in scan and ("arrival_day" in scan or "order_bucket" in scan)


def test_a_batch_leaves_no_copy_of_its_lines(spark, warehouse):
    wh, lines, _ = warehouse
    sales_stream.prepare_tables(wh)
    copies = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(copies.iterdir())
    sales_stream.process_batch(wh, spark.createDataFrame(lines, TRANSACTION_FEED), sales_stream.stream_batch_label(0))
    assert fact_by_order(wh)
    assert set(copies.iterdir()) == before and not list(Path(wh.folder).glob("decided_lines*"))


def test_a_batch_is_read_and_shuffled_once_for_its_decisions(spark, warehouse):
    wh, lines, root = warehouse
    land(spark, f"{root}/landing", lines)
    landed = sales_stream.by_order(sales_stream.parse_transaction_lines(spark.read.parquet(f"{root}/landing")))
    earlier = spark.createDataFrame([(6,)], "order_id long")
    decided = sales_stream.decide(landed.repartition("_order").distinct(), wh.table("products"), earlier)
    plan = decided._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f"{root}/landing") == 1 and plan.count("REPARTITION_BY_COL") == 1
    assert plan.count("Exchange hashpartitioning(_order") == 1
    reasons = {(r["feed_file"], r["line_no"]): r["reason"] for r in decided.collect()}
    assert len(reasons) == len(lines) and list(reasons.values()).count("repeated_order") == 3
