"""Cohorts, forecasts, reconciliation and quarantine cascades."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.feeds import GOLDEN_CUSTOMERS, GOLDEN_PRODUCTS, transaction_rows, write_feeds
from tests.oracle import run_sql, same_rows
from tillstar import jobs
from tillstar.operators import customers, forecast, reconciliation

SALES = "order_id bigint, order_date timestamp_ntz, customer_id bigint, product_id bigint, store_id bigint, quantity int, total_sale decimal(10,2)"


def sales(spark, rows):
    text = SALES.replace("timestamp_ntz", "string").replace("decimal(10,2)", "string")
    return spark.createDataFrame(rows, text).selectExpr("* except (order_date, total_sale)", "cast(order_date AS timestamp_ntz)", "cast(total_sale AS decimal(10,2))")


@pytest.mark.parametrize("name, sql", [("customer_cohort_retention", customers.COHORT_RETENTION_SQL), ("load_quarantine_cascade", reconciliation.QUARANTINE_CASCADE_SQL)])
def test_match_sql(spark, sf001, odd_dir, name, sql):
    for folder in (sf001, odd_dir):
        ok, why = same_rows(getattr(jobs, name)(spark, folder).collect(), run_sql(folder, sql))
        assert ok, why


def test_cohorts_keep_their_laws(spark, sf001):
    fact = jobs.loaded_star(spark, sf001).table("sales")
    rows = jobs.customer_cohort_retention(spark, sf001).collect()
    first = [r for r in rows if r.months_later == 0]
    assert {r.retention for r in first} == {D("100.00")}
    assert sum(r.cohort_customers for r in first) == fact.select("customer_id").distinct().count()
    assert sum(r.revenue for r in rows) == fact.agg(F.sum("total_sale")).first()[0]


def test_later_sales_change_what_was_sold_but_not_the_forecast(spark, sf001):
    fact = jobs.loaded_star(spark, sf001).table("sales")
    later = F.col("order_date") >= F.lit("2020-07-01").cast("timestamp_ntz")
    changed = fact.withColumn("total_sale", F.when(later, F.col("total_sale") * 3).otherwise(F.col("total_sale")).cast("decimal(10,2)"))
    rows, other = (sorted(forecast.store_revenue_forecast(f).collect()) for f in (fact, changed))
    assert [r[:3] for r in rows] == [r[:3] for r in other] and [r.actual * 3 for r in rows] == [r.actual for r in other]
    assert len(rows) == 6 * len({r.store_id for r in rows}) and min(r.forecast for r in rows) >= 0
    year_ago = fact.groupBy("store_id", F.date_format(F.col("order_date") + F.expr("interval 1 year"), "yyyy-MM").alias("month")).agg(F.sum("total_sale").alias("total"))
    repeated = {(r.store_id, r.month): r.total for r in year_ago.collect()}
    assert sum(abs(r.forecast - r.actual) for r in rows) <= sum(abs(repeated.get((r.store_id, r.month), 0) - r.actual) for r in rows)


def test_forecast_with_little_history(spark):
    rows = [(1, "2020-06-03 10:00:00", 1, 10, 1, 1, "12.00"), (2, "2018-01-03 10:00:00", 1, 10, 2, 1, "5.00"), (3, "2020-08-01 00:00:00", 1, 10, 3, 1, "7.00"), (4, "2020-06-01 00:00:00", 1, None, None, 1, "0.00")]
    got = sorted(map(tuple, forecast.store_revenue_forecast(sales(spark, rows)).collect()))
    assert got == [(s, f"2020-{m:02d}", D("1.00") if s == 1 else D("0.00"), D("0.00")) for s in (1, 2) for m in range(7, 13)]


def test_facts_differ_by_what_is_listed(spark):
    day = "2020-01-01 10:00:00"
    batch = sales(spark, [(1, day, 1, 10, 1, 1, "2.00"), (2, day, 1, None, None, 1, "0.00"), (3, day, 1, 10, 1, 1, "2.00")])
    stream = sales(spark, [(1, day, 1, 10, 1, 1, "2.00"), (3, day, 1, 10, 1, 2, "4.00"), (4, day, None, 10, 1, 1, "2.00"), (5, day, 1, 10, 1, 1, "2.00")])
    quarantine = spark.createDataFrame([("transactions", 5, "repeated_key", 2), ("stores", 4, "column_rule", 1)], "table_name string, key_value bigint, reason string, n_rows bigint")
    rows = reconciliation.compare_facts(batch, stream, quarantine).collect()
    assert sorted((r.order_id, r.reason) for r in rows) == [(2, "unmatched_product"), (3, "different_values"), (4, "no_known_customer"), (5, "repeated_key")]
    total = lambda f: f.agg(F.sum("total_sale")).first()[0]
    assert total(batch) - total(stream) == sum(r.batch_total or 0 for r in rows) - sum(r.stream_total or 0 for r in rows)


def test_a_store_with_two_names_takes_its_products_and_sales_along(spark):
    # Made-up feeds: store 2 is written in two ways.
    products = [*GOLDEN_PRODUCTS, (40, "Lamp", "9.00", 200, "Borel", 2, "SOUTH")]
    lines = [(1, "2019-01-05 10:00:00", 30, 2, 1, "x"), (2, "2019-01-05 10:00:00", 40, 2, 1, "x"), (3, "2019-01-05 10:00:00", 10, 2, 1, "x"), (4, "2019-01-05 10:00:00", 30, 2, 77, "x")]
    folder = write_feeds(spark, GOLDEN_CUSTOMERS, products, transaction_rows(lines))
    rows = jobs.load_quarantine_cascade(spark, folder).collect()
    assert {(r.store_id, r.table_name, r.key_value) for r in rows} == {(2, "stores", 2), (2, "products", 30), (2, "products", 40), (2, "transactions", 1), (2, "transactions", 2)}
    assert {tuple(r)[1:] for r in rows} <= {tuple(r) for r in jobs.load_quarantine(spark, folder).collect()}
