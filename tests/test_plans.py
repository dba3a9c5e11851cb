"""Plan shape: no Cartesian products or Python evaluation, filters reach the scan."""

from __future__ import annotations

import pytest

from tests.feeds import GOLDEN_CUSTOMERS, GOLDEN_LINES, GOLDEN_PRODUCTS, transaction_rows, write_feeds
from tillstar import jobs
from tillstar.session import LEAST_PARTS, apply_warehouse_conf

REPORTS = [
    "top_products_by_day_type",
    "store_quarterly_growth",
    "supplier_contribution",
    "supplier_contribution_case_insensitive",
    "seasonal_product_sales",
    "monthly_volatility",
    "product_affinity",
    "yearly_revenue_rollup",
    "yearly_revenue_rollup_levels",
    "half_year_product_sales",
    "revenue_spikes_compat",
    "revenue_spikes_daily",
    "report_total_reconciliation",
    "enrich_transactions",
    "unmatched_transactions",
    "enrichment_summary",
    "build_sales_fact",
]


@pytest.fixture(scope="module")
def golden(spark):
    return write_feeds(spark, GOLDEN_CUSTOMERS, GOLDEN_PRODUCTS, transaction_rows(GOLDEN_LINES))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_or_python(spark, golden, name):
    text = plan_text(getattr(jobs, name)(spark, golden))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in text, f"{name} plans {bad}"


def test_large_shuffles_have_many_parts_even_in_a_session_with_few(spark):
    apply_warehouse_conf(spark)
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < LEAST_PARTS
    assert f", {LEAST_PARTS})" in plan_text(spark.range(10).repartition("id"))


@pytest.mark.parametrize("name", ["revenue_spikes_compat", "revenue_spikes_daily"])
def test_averages_are_not_computed_for_every_day(spark, golden, name):
    assert "Window" not in plan_text(getattr(jobs, name)(spark, golden))


def test_year_filter_reaches_the_scan(spark, golden):
    df = jobs.store_quarterly_growth(spark, golden)
    df.collect()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan_text(df)


def test_reports_read_only_needed_columns(spark, golden):
    text = plan_text(jobs.top_products_by_day_type(spark, golden))
    assert "ReadSchema: struct<order_date:timestamp_ntz,product_id:bigint,total_sale:decimal(10,2)>" in text
