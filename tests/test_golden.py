"""The seven-transaction example end to end, with the expected report rows."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from tests.feeds import GOLDEN_CUSTOMERS, GOLDEN_LINES, GOLDEN_PRODUCTS, transaction_rows, write_feeds
from tillstar import jobs


@pytest.fixture(scope="module")
def golden(spark):
    return write_feeds(spark, GOLDEN_CUSTOMERS, GOLDEN_PRODUCTS, transaction_rows(GOLDEN_LINES))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions(spark, golden):
    assert sorted(rows(jobs.build_stores(spark, golden))) == [(1, "North"), (2, "South")]
    assert sorted(rows(jobs.build_suppliers(spark, golden))) == [(100, "Acme"), (200, "Borel")]
    prices = sorted(r[2] for r in rows(jobs.build_products(spark, golden)))
    assert prices == [D("2.50"), D("4.00"), D("100.00")]
    assert [r[2] for r in sorted(rows(jobs.build_customers(spark, golden)))] == ["Male", "Female", "Unknown"]


def test_load_and_quarantine(spark, golden):
    fact = rows(jobs.warehouse_batch_load(spark, golden))
    assert sorted(r[0] for r in fact) == [1, 2, 3, 4, 5, 6]
    assert sum(r[6] for r in fact) == D("337.50")
    assert rows(jobs.load_quarantine(spark, golden)) == []
    assert rows(jobs.warehouse_batch_load_strict(spark, golden)) == []


def test_enrichment(spark, golden):
    wide = rows(jobs.enrich_transactions(spark, golden))
    assert sorted(r[0] for r in wide) == [1, 2, 3, 4, 5, 6, 7]
    assert sum(r[11] for r in wide) == D("340.00")
    assert [r[3] for r in wide if r[0] == 7] == [None]
    assert rows(jobs.enrichment_summary(spark, golden)) == [(7, 7, 0)]
    assert rows(jobs.unmatched_transactions(spark, golden)) == []
    placeholders = rows(jobs.enrich_transactions_placeholders(spark, golden))
    assert {(r[3], r[4], r[7], r[9]) for r in placeholders} == {("Customer Name", "Gender", "Supplier Name", "Store Name")}


def test_top_products_by_day_type(spark, golden):
    assert rows(jobs.top_products_by_day_type(spark, golden)) == [
        ("2019-07", "Weekday", 20, D("200.00")),
        ("2019-01", "Weekday", 20, D("100.00")),
        ("2019-12", "Weekend", 30, D("20.00")),
        ("2019-01", "Weekend", 10, D("15.00")),
        ("2020-02", "Weekday", 10, D("2.50")),
    ]


def test_store_quarterly_growth(spark, golden):
    assert sorted(rows(jobs.store_quarterly_growth(spark, golden))) == [
        (1, 1, D("115.00"), None),
        (1, 3, D("200.00"), D("73.91")),
        (2, 4, D("20.00"), None),
    ]


def test_supplier_contribution(spark, golden):
    assert rows(jobs.supplier_contribution(spark, golden)) == [
        ("North", "Acme", "Desk, oak", D("300.00")),
        ("North", "Acme", "Pen", D("17.50")),
        ("South", "Borel", "Pen", D("20.00")),
    ]


def test_seasonal_product_sales(spark, golden):
    assert rows(jobs.seasonal_product_sales(spark, golden)) == [
        ("Summer", "Desk, oak", D("200.00")),
        ("Winter", "Desk, oak", D("100.00")),
        ("Winter", "Pen", D("37.50")),
    ]


def test_monthly_volatility(spark, golden):
    assert rows(jobs.monthly_volatility(spark, golden)) == [
        ("North", "Acme", "2019-01", D("0.0000")),
        ("North", "Acme", "2019-07", D("73.9130")),
        ("North", "Acme", "2020-02", D("-98.7500")),
        ("South", "Borel", "2019-12", D("0.0000")),
    ]


def test_product_affinity(spark, golden):
    assert rows(jobs.product_affinity(spark, golden)) == [(10, 20, 3), (10, 30, 1), (20, 30, 1)]


def test_yearly_revenue_rollup(spark, golden):
    got = rows(jobs.yearly_revenue_rollup(spark, golden))
    assert len(got) == 13
    assert got[:2] == [(None, "Total", "Total", "Total", D("337.50")), (2019, "Total", "Total", "Total", D("335.00"))]
    levels = rows(jobs.yearly_revenue_rollup_levels(spark, golden))
    assert sorted(r[0] for r in levels) == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 4]


def test_half_year_product_sales(spark, golden):
    assert rows(jobs.half_year_product_sales(spark, golden)) == [
        ("Desk, oak", "H1", D("100.00"), 1),
        ("Desk, oak", "H2", D("200.00"), 2),
        ("Pen", "H1", D("17.50"), 7),
        ("Pen", "H2", D("20.00"), 5),
    ]


def test_revenue_spikes(spark, golden):
    compat = rows(jobs.revenue_spikes_compat(spark, golden))
    assert len(compat) == 5
    outliers = [r for r in compat if r[4] == "Outlier"]
    assert [(r[0], str(r[1]), r[2], r[3]) for r in outliers] == [("Pen", "2019-01-05", D("5.833333"), D("30.00"))]
    daily = rows(jobs.revenue_spikes_daily(spark, golden))
    assert len(daily) == 5 and all(r[5] == "Normal" for r in daily)
    assert [(r[3], r[4]) for r in daily if r[0] == 10 and str(r[2]) == "2019-01-05"] == [(D("8.750000"), D("15.00"))]


def test_store_quarterly_sales_view(spark, golden):
    assert rows(jobs.store_quarterly_sales_view(spark, golden)) == [
        ("North", "2019", 1, D("115.00")),
        ("North", "2019", 3, D("200.00")),
        ("North", "2020", 1, D("2.50")),
        ("South", "2019", 4, D("20.00")),
    ]


def test_view_reads_current_rows(spark, golden):
    wh = jobs.loaded_star(spark, golden)
    before = rows(jobs.store_quarterly_sales_view(spark, golden))
    extra = wh.table("sales").where("order_id = 6").selectExpr(
        "60 AS order_id", "order_date", "customer_id", "product_id", "store_id", "quantity", "total_sale"
    )
    wh.append("sales", extra)
    after = rows(wh.table("region_store_quarterly_sales"))
    assert [r for r in after if r[1] == "2020"] == [("North", "2020", 1, D("5.00"))]
    assert len(after) == len(before)
    jobs._LOADED.clear()


def test_reconciliation_and_audit(spark, golden):
    recon = rows(jobs.report_total_reconciliation(spark, golden))
    assert all(r[3] for r in recon) and {r[2] for r in recon} == {D("337.50")}
    audit = dict(rows(jobs.load_audit_counts(spark, golden)))
    assert audit == {"landed": 7, "lines": 7, "staged_rows": 7, "no_known_customer": 1, "quarantined": 0, "loaded": 6}
