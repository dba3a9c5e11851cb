"""One entry point per warehouse job, each taking ``(spark, feeds_dir)``.

``feeds_dir`` holds the landed feeds as Parquet tables ``customer_feed``,
``product_feed`` and ``transaction_feed``. Jobs that report on the loaded star share
one load per feed folder and session; jobs that change the warehouse (the enrichment
batch, the sales reset, the full script) run their own load into their own database so
they never disturb the shared star. Warehouses live under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import affinity, customers, forecast, reconciliation, reports, restatements, segments
from tillstar.operators.enrichment import (
    enrich_transactions as _enrich,
    enrichment_summary as _summary,
    unmatched_transactions as _unmatched,
    with_placeholders,
)
from tillstar.operators.facts import build_sales_fact as _narrow_fact
from tillstar.plans import batch_load, corrections, release
from tillstar.plans.enrichment_batch import sales_enrichment_batch as _enrichment_batch
from tillstar.plans.script import run_script
from tillstar.session import apply_warehouse_conf, shared_folder
from tillstar.sources import jdbc
from tillstar.sources.feeds import (
    feed_state,
    read_feeds,
    stage_customers,
    stage_products,
    stage_transaction_lines,
)
from tillstar.sources.warehouse import Warehouse

# Warehouses opened in this process, each with the state of the feed folder that it was loaded from.
_LOADED: dict[str, tuple[Warehouse, tuple]] = {}


def warehouse_root(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/warehouse"


def database_name(purpose: str, feeds_dir: str) -> str:
    digest = hashlib.sha1(os.path.abspath(feeds_dir).encode()).hexdigest()[:10]
    return f"tillstar_{purpose}_{digest}"


def _remember(spark: SparkSession, feeds_dir: str, purpose: str, warehouse: Warehouse) -> Warehouse:
    _LOADED[database_name(purpose, feeds_dir)] = warehouse, feed_state(spark, feeds_dir)
    return warehouse


def _known(spark: SparkSession, feeds_dir: str, purpose: str) -> Warehouse | None:
    """The warehouse opened earlier in this process, unless the feed files changed since."""
    warehouse, state = _LOADED.get(database_name(purpose, feeds_dir), (None, None))
    if warehouse is not None and warehouse.spark is spark and state == feed_state(spark, feeds_dir) and warehouse.exists():
        return warehouse
    return None


def loaded_star(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """The shared warehouse of ``feeds_dir``, loaded only if no session has stored one from these feeds."""
    apply_warehouse_conf(spark)
    warehouse = _known(spark, feeds_dir, "star")
    if warehouse is None:
        found, _ = batch_load.open_or_load(spark, read_feeds(spark, feeds_dir), warehouse_root(spark), database_name("star", feeds_dir))
        warehouse = _remember(spark, feeds_dir, "star", found)
    return warehouse


# Tables a job that continues after the batch load needs from it.
LOADED_TABLES = (
    "staging_customers",
    "staging_products",
    "staging_transactions",
    "transaction_lines",
    "quarantine",
    "stores",
    "suppliers",
    "products",
    "customers",
    "sales",
)


def copy_of_star(spark: SparkSession, feeds_dir: str, purpose: str) -> Warehouse:
    """A new warehouse that starts with the loaded star's tables.

    Jobs that change the warehouse after the load (replacing or emptying the fact) work
    on it, so the shared star stays as loaded. No table is copied.
    """
    source = loaded_star(spark, feeds_dir)
    wh = Warehouse.new(spark, warehouse_root(spark), database_name(purpose, feeds_dir))
    wh.borrow(source, LOADED_TABLES)
    return wh


def enriched_warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """A warehouse whose sales table was replaced by the enrichment batch (shared per process)."""
    apply_warehouse_conf(spark)
    warehouse = _known(spark, feeds_dir, "enriched")
    if warehouse is None:
        warehouse = _remember(spark, feeds_dir, "enriched", _enrichment_batch(copy_of_star(spark, feeds_dir, "enriched")))
    return warehouse


# -- dimensions and checks straight from the feeds ----------------------------------------
def _built(spark: SparkSession, feeds_dir: str) -> batch_load.Built:
    apply_warehouse_conf(spark)
    feeds = read_feeds(spark, feeds_dir)
    return batch_load.build_all(
        stage_customers(feeds.customers),
        stage_products(feeds.products),
        stage_transaction_lines(feeds.transactions),
    )


def build_stores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct store id and name pairs of the product feed."""
    return _built(spark, feeds_dir).stores


def build_suppliers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One row per supplier id with its alphabetically least name."""
    return _built(spark, feeds_dir).suppliers


def build_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Products with cleaned prices; no de-duplication or filtering."""
    return _built(spark, feeds_dir).products


def build_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers with gender mapped to Male, Female or Unknown."""
    return _built(spark, feeds_dir).customers


def _staged_star(spark: SparkSession, feeds_dir: str) -> tuple[Warehouse, batch_load.Built]:
    """The loaded warehouse and its tables as built from its stored staging tables."""
    wh = loaded_star(spark, feeds_dir)
    built = batch_load.build_all(
        wh.table("staging_customers"), wh.table("staging_products"), wh.table("transaction_lines")
    )
    return wh, built


def build_sales_fact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The narrow fact without quarantine: known customers' lines with store and total looked up."""
    wh, b = _staged_star(spark, feeds_dir)
    return _narrow_fact(wh.table("transaction_lines"), b.customers, b.products)


def check_primary_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Null or repeated keys of the five keyed tables as built (written by the load)."""
    return loaded_star(spark, feeds_dir).table("check_primary_keys")


def check_foreign_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Dangling references of the five relationships, before quarantine (written by the load)."""
    return loaded_star(spark, feeds_dir).table("check_foreign_keys")


def check_column_rules(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows breaking the column rules, before quarantine (written by the load)."""
    return loaded_star(spark, feeds_dir).table("check_column_rules")


# -- the batch load ----------------------------------------------------------------------
def warehouse_batch_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Run the batch load into the shared star and return the sales fact it wrote."""
    apply_warehouse_conf(spark)
    wh = batch_load.warehouse_batch_load(spark, read_feeds(spark, feeds_dir), warehouse_root(spark), database_name("star", feeds_dir))
    return _remember(spark, feeds_dir, "star", wh).table("sales")


def warehouse_batch_load_strict(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load only when nothing would be quarantined; otherwise write nothing and return the violations."""
    apply_warehouse_conf(spark)
    db = database_name("strict", feeds_dir)
    wh, violations = batch_load.warehouse_batch_load_strict(
        spark, read_feeds(spark, feeds_dir), warehouse_root(spark), db
    )
    return violations


def load_quarantine(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows the batch load keeps out of the warehouse, with a reason each."""
    return loaded_star(spark, feeds_dir).table("quarantine")


def load_audit_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Transaction lines at each stage of the load."""
    return batch_load.load_audit_counts(read_feeds(spark, feeds_dir), loaded_star(spark, feeds_dir))


def warehouse_preview(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Up to ten rows of each star table, by table and key."""
    return batch_load.preview(loaded_star(spark, feeds_dir))


def warehouse_reset(spark: SparkSession, feeds_dir: str, purpose: str = "star") -> DataFrame:
    """Drop the warehouse that any session loaded from ``feeds_dir``; list the columns of the eight empty tables."""
    apply_warehouse_conf(spark)
    database = database_name(purpose, feeds_dir)
    _LOADED.pop(database, None)
    return batch_load.reset_warehouse(spark, warehouse_root(spark), database)


def sales_table_reset(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Replace a loaded warehouse's sales with an empty wide fact; list its columns."""
    wh = copy_of_star(spark, feeds_dir, "salesreset")
    wh.reset_sales()
    return wh.schema_listing(["sales"]).drop("table_name")


# -- reports over the star ------------------------------------------------------------------
def top_products_by_day_type(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.top_products_by_day_type(loaded_star(spark, feeds_dir).table("sales"))


def store_quarterly_growth(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.store_quarterly_growth(loaded_star(spark, feeds_dir).table("sales"), year=2019)


def supplier_contribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.supplier_contribution(loaded_star(spark, feeds_dir).star())


def supplier_contribution_case_insensitive(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.supplier_contribution_case_insensitive(loaded_star(spark, feeds_dir).star())


def seasonal_product_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.seasonal_product_sales(loaded_star(spark, feeds_dir).star())


def monthly_volatility(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.monthly_volatility(loaded_star(spark, feeds_dir).star())


def product_affinity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    star = loaded_star(spark, feeds_dir).star()
    return affinity.product_affinity(star.sales, star.products)


def yearly_revenue_rollup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.yearly_revenue_rollup(loaded_star(spark, feeds_dir).star())


def yearly_revenue_rollup_levels(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.yearly_revenue_rollup_levels(loaded_star(spark, feeds_dir).star())


def half_year_product_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.half_year_product_sales(loaded_star(spark, feeds_dir).star())


def revenue_spikes_compat(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.revenue_spikes_compat(loaded_star(spark, feeds_dir).star())


def revenue_spikes_daily(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.revenue_spikes_daily(loaded_star(spark, feeds_dir).star())


def store_quarterly_sales_view(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish the quarterly store sales view in the warehouse and read it back."""
    return reports.publish_quarterly_view(loaded_star(spark, feeds_dir))


def report_total_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.report_totals(loaded_star(spark, feeds_dir).star())


def customer_cohort_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How many customers of each starting month keep buying, and what they spend."""
    return customers.cohort_retention(loaded_star(spark, feeds_dir).table("sales"))


def store_revenue_forecast(spark: SparkSession, feeds_dir: str, start: str = "2020-07") -> DataFrame:
    """Each store's monthly revenue for half a year from ``start``, as forecast and as sold."""
    return forecast.store_revenue_forecast(loaded_star(spark, feeds_dir).table("sales"), start)


def load_quarantine_cascade(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What each quarantined store takes with it: its products and their sales."""
    wh, built = _staged_star(spark, feeds_dir)
    return reconciliation.quarantine_cascade(wh.table("quarantine"), built.products, wh.table("screened_transactions"))


def quarantine_release(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The sales fact after conflicting master records were merged and their sales brought back."""
    _, built = _staged_star(spark, feeds_dir)
    wh = copy_of_star(spark, feeds_dir, "release")
    # The fact gets more rows, so it needs files of its own.
    wh.write("sales", wh.table("sales"))
    return release.release_quarantine(wh, built)


def revenue_restatements(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How each month's revenue changed from one month's report to the next."""
    lines, products, _, _, kept_customers = _lines_and_dims(spark, feeds_dir)
    return restatements.revenue_restatements(corrections.valid_versions(lines, kept_customers, products))


def customer_segments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers in up to five segments by recency, frequency and revenue."""
    return segments.customer_segments(loaded_star(spark, feeds_dir).table("sales"))


# -- enrichment -------------------------------------------------------------------------------
def _lines_and_dims(spark: SparkSession, feeds_dir: str):
    wh = loaded_star(spark, feeds_dir)
    return (
        wh.table("transaction_lines"),
        wh.table("products"),
        wh.table("suppliers"),
        wh.table("stores"),
        wh.table("customers"),
    )


def enrich_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Wide 12-column sales rows of the staged transactions that join a kept product."""
    return _enrich(*_lines_and_dims(spark, feeds_dir))


def enrich_transactions_placeholders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The enriched rows with fixed placeholder text for the four looked-up names."""
    return with_placeholders(_enrich(*_lines_and_dims(spark, feeds_dir)))


def unmatched_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lines, products, *_ = _lines_and_dims(spark, feeds_dir)
    return _unmatched(lines, products)


def enrichment_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    lines, products, *_ = _lines_and_dims(spark, feeds_dir)
    return _summary(lines, products)


def sales_enrichment_batch(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Run the load and the enrichment batch; return the wide sales table it leaves."""
    return _enrichment_batch(copy_of_star(spark, feeds_dir, "enrichbatch")).table("sales")


def top_products_by_day_type_enriched(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.top_products_by_day_type(enriched_warehouse(spark, feeds_dir).table("sales"))


def store_quarterly_growth_enriched(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.store_quarterly_growth(enriched_warehouse(spark, feeds_dir).table("sales"), year=2019)


# -- the whole script -------------------------------------------------------------------------
def warehouse_script_end_to_end(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Reset, load, preview, the ten reports and the view; one row per step with its count."""
    apply_warehouse_conf(spark)
    return run_script(spark, read_feeds(spark, feeds_dir), warehouse_root(spark), database_name("script", feeds_dir))


# -- JDBC --------------------------------------------------------------------------------------
def jdbc_master_data_read(spark: SparkSession, feeds_dir: str, url: str | None = None, ranges: int = 8) -> DataFrame:
    """Write the kept products over JDBC, then read them back in parallel id ranges.

    ``url`` names the database; by default an in-memory database inside this process,
    which only a local session can share with its tasks. The table is read back in
    ``ranges`` parallel parts.
    """
    url = url or jdbc.in_process_url(spark, database_name("jdbc", feeds_dir))
    products = loaded_star(spark, feeds_dir).table("products")
    jdbc.replace_tables(spark, url, [jdbc.Table("products", products, "product_id")])
    return jdbc.read_ranges(
        spark,
        url,
        "products",
        columns=["product_id", "product_name", "product_price", "supplier_id", "store_id"],
        partition_column="product_id",
        num_partitions=ranges,
        schema=products.schema,
    )


def jdbc_sales_write(spark: SparkSession, feeds_dir: str, url: str | None = None, ranges: int = 8) -> DataFrame:
    """Replace the JDBC table ``sales`` with the enriched rows and read it back."""
    url = url or jdbc.in_process_url(spark, database_name("jdbc", feeds_dir))
    enriched = _enrich(*_lines_and_dims(spark, feeds_dir))
    jdbc.replace_tables(spark, url, [jdbc.Table("sales", enriched, "order_id")])
    return jdbc.read_ranges(
        spark,
        url,
        "sales",
        columns=list(enriched.columns),
        partition_column="order_id",
        num_partitions=ranges,
        schema=enriched.schema,
    )


def jdbc_star_publish(spark: SparkSession, feeds_dir: str, url: str | None = None) -> DataFrame:
    """Publish the loaded star over JDBC with its primary and foreign keys; list the keys that the database reports."""
    url = url or jdbc.in_process_url(spark, database_name("jdbcstar", feeds_dir))
    star = loaded_star(spark, feeds_dir).star()
    tables = [
        jdbc.Table("stores", star.stores, "store_id"),
        jdbc.Table("suppliers", star.suppliers, "supplier_id"),
        jdbc.Table("products", star.products, "product_id", {"supplier_id": "suppliers", "store_id": "stores"}),
        jdbc.Table("customers", star.customers, "customer_id"),
        jdbc.Table("sales", star.sales, "order_id", {"customer_id": "customers", "product_id": "products", "store_id": "stores"}),
    ]
    jdbc.replace_tables(spark, url, tables)
    return jdbc.key_report(spark, url, [t.name for t in tables])
