"""Released quarantine, restated months, segments and product pairs under skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.feeds import GOLDEN_CUSTOMERS, GOLDEN_PRODUCTS, transaction_rows, write_feeds
from tests.oracle import run_sql, same_rows
from tests.test_customers_and_stores import sales
from tillstar import jobs
from tillstar.operators import affinity, restatements, segments
from tillstar.plans import release


@pytest.mark.parametrize("name, sql", [("quarantine_release", release.QUARANTINE_RELEASE_SQL), ("revenue_restatements", restatements.REVENUE_RESTATEMENTS_SQL)])
def test_match_sql(spark, sf001, odd_dir, name, sql):
    for folder in (sf001, odd_dir):
        ok, why = same_rows(getattr(jobs, name)(spark, folder).collect(), run_sql(folder, sql))
        assert ok, why


def test_a_merged_store_brings_its_sales_back_once(spark):
    # Made-up feeds: store 2 and customer 2 are written in two ways, product 50 never has a price.
    products = [*GOLDEN_PRODUCTS, (40, "Lamp", "9.00", 200, "Borel", 2, "SOUTH"), (50, "Vase", "none", 200, "Borel", 2, "South"), (50, "Vase", None, 200, "Borel", 2, "South")]
    day = "2019-01-05 10:00:00"
    lines = [(1, day, 30, 2, 1, "x"), (2, day, 40, 2, 2, "x"), (3, day, 10, 2, 1, "x"), (4, day, 50, 2, 1, "x"), (5, day, 30, 1, 1, "x"), (5, day, 30, 2, 1, "x"), (6, day, None, 2, 2, "x")]
    folder = write_feeds(spark, [*GOLDEN_CUSTOMERS, (2, "Cust 2", "male")], products, transaction_rows(lines))
    rows = {r.order_id: (r.store_id, str(r.total_sale), r.released) for r in jobs.quarantine_release(spark, folder).collect()}
    assert rows == {1: (2, "8.00", True), 2: (2, "18.00", True), 3: (1, "5.00", False), 6: (None, "0.00", True)}
    warehouse, _ = jobs._LOADED[jobs.database_name("star", folder)]
    assert warehouse.table("sales").count() == 1

    released = jobs.Warehouse(spark, jobs.warehouse_root(spark), jobs.database_name("release", folder))
    assert {(r.table_name, r.key_value) for r in released.table("quarantine").collect()} == {("products", 50), ("transactions", 4), ("transactions", 5)}
    assert released.table("stores").where("store_id = 2").first().store_name == "SOUTH"
    _, built = jobs._staged_star(spark, folder)
    again = release.release_quarantine(released, built).collect()
    assert {r.order_id: (r.store_id, str(r.total_sale), r.released) for r in again} == rows and len(again) == 4


def test_a_correction_changes_both_months(spark):
    # order, received month, sale month, total
    rows = [(1, 1, 1, "5.00"), (1, 3, 2, "7.00"), (2, 1, 1, "1.00"), (2, 1, 1, "2.00"), (2, 2, 1, "2.00"), (3, 3, 1, "0.00")]
    versions = spark.createDataFrame([(o, f"2020-{r:02d}-05 00:00:00", i, f"2020-{m:02d}-01 00:00:00", t) for i, (o, r, m, t) in enumerate(rows)], "order_id long, received_at string, line_no int, order_date string, total_sale string")
    versions = versions.selectExpr("order_id", "cast(received_at AS timestamp_ntz) AS received_at", "'f' AS feed_file", "line_no", "cast(order_date AS timestamp_ntz) AS order_date", "cast(total_sale AS decimal(10,2)) AS total_sale")
    got = {tuple(map(str, r)) for r in restatements.revenue_restatements(versions).collect()}
    assert got == {("2020-01", "2020-01", "7.00", "7.00"), ("2020-01", "2020-03", "2.00", "-5.00"), ("2020-02", "2020-03", "7.00", "7.00")}


def test_segments_are_tight_and_repeat(spark, sf001):
    fact = jobs.loaded_star(spark, sf001).table("sales")
    found = segments.customer_segments(fact).checkpoint()
    again = segments.customer_segments(fact.repartition(5, "order_id"))
    assert sorted(found.collect()) == sorted(again.collect())
    assert found.count() == fact.select("customer_id").distinct().count()

    rows = segments._scaled(found).toPandas()
    points = rows[["x", "y", "z"]].to_numpy(float)
    assert abs(points.mean(0)).max() < 1e-6 and abs(points.std(0) - 1).max() < 1e-6

    def spread(labels):
        means = rows[["x", "y", "z"]].astype(float).groupby(labels).transform("mean").to_numpy()
        return ((points - means) ** 2).sum()

    order = rows.sort_values(["revenue", "customer_id"]).index
    fifths = rows["segment"].astype("int64") * 0
    fifths.loc[order] = [i * 5 // len(rows) for i in range(len(rows))]
    assert spread(rows["segment"]) <= 0.8 * spread(fifths)
    means = rows[["x", "y", "z"]].astype(float).groupby(rows["segment"]).mean()
    nearest = ((points[:, None] - means.to_numpy()[None]) ** 2).sum(2).argmin(1)
    assert (means.index.to_numpy()[nearest] != rows["segment"]).mean() <= 0.01
    revenue = rows["revenue"].astype(float).groupby(rows["segment"]).mean()
    assert list(revenue.index) == list(range(1, len(revenue) + 1)) and revenue.is_monotonic_decreasing


def test_segments_of_few_customers(spark):
    rows = [(i, "2020-01-01 10:00:00", i % 3, 1, 1, 1, "5.00") for i in range(9)]
    same = segments.customer_segments(sales(spark, rows)).collect()
    assert {(r.recency_days, r.orders, str(r.revenue), r.segment) for r in same} == {(0, 3, "15.00", 1)} and len(same) == 3
    assert segments.customer_segments(sales(spark, rows).limit(0)).count() == 0


def test_all_pairs_of_a_hot_customer_are_counted(spark):
    rows = [(i, "2020-01-01 10:00:00", 1 if i % 3 else i % 5, i * i % 97, 1, 1, "1.00") for i in range(2000)]
    fact = sales(spark, rows)
    products = fact.select("product_id").distinct()
    expected: dict[tuple, int] = {}
    counts = affinity.customer_product_counts(fact, products)
    by_customer: dict[int, list] = {}
    for r in counts.collect():
        by_customer.setdefault(r.customer_id, []).append((r.product_id, r.n))
    for held in by_customer.values():
        for a, n in held:
            for b, m in held:
                if a < b:
                    expected[a, b] = expected.get((a, b), 0) + n * m
    for block in (1, 7, 512):
        assert {(r.product_a, r.product_b): r.frequency for r in affinity.pair_frequencies(counts, block).collect()} == expected
    top = affinity.product_affinity_with_total(fact, products, 3).collect()
    assert {r.all_pairs for r in top} == {sum(expected.values())} and len(top) == 3
    assert affinity.product_affinity_with_total(fact.limit(0), products).count() == 0
