"""The batch load: three feeds into a checked star schema.

Steps, each a Spark job writing a table of the warehouse database:

1. empty the warehouse's database (tables of earlier loads keep their files);
2. write the three staging tables (customers as delivered, products space-trimmed,
   transaction lines parsed, one row per landed line);
3. keep the distinct transactions aside until step 5 is done, and check keys, references and column rules over the tables as built;
4. screen the dimensions and write the kept stores, suppliers, products and customers;
5. screen the transactions once and write them with a reason for each row left out;
6. write the quarantine and the sales fact from the screened rows;
7. mark the load as finished, with a checksum of the feeds that it came from.

Later steps read the tables written by earlier ones, so each step's plan starts from
stored Parquet rather than re-running the lineage of the steps before it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.cleansing import money_overflows
from tillstar.operators.dimensions import build_customers, build_products, build_stores, build_suppliers
from tillstar.operators.facts import build_sales_fact, priced_sales
from tillstar.operators.quality import (
    Screened,
    ScreenedDimensions,
    check_column_rules,
    check_foreign_keys,
    check_primary_keys,
    fact_from_screened,
    screen_dimensions,
    screen_transactions,
)
from tillstar.schema import STAGED_TRANSACTION_COLUMNS
from tillstar.sources.feeds import Feeds, fingerprint, stage_customers, stage_products, stage_transaction_lines, staged_rows
from tillstar.sources.warehouse import Warehouse

QUARANTINE_COLUMNS = ["table_name", "key_value", "reason", "n_rows"]


@dataclass(frozen=True)
class Built:
    """Tables as built from staging, before quarantine."""

    stores: DataFrame
    suppliers: DataFrame
    products: DataFrame
    customers: DataFrame
    transactions: DataFrame  # distinct staged rows


def build_all(staging_customers: DataFrame, staging_products: DataFrame, staging_lines: DataFrame) -> Built:
    return Built(
        stores=build_stores(staging_products),
        suppliers=build_suppliers(staging_products),
        products=build_products(staging_products),
        customers=build_customers(staging_customers),
        transactions=staged_rows(staging_lines),
    )


@dataclass(frozen=True)
class Plan:
    """The quarantine decisions and the rows the load keeps, as lazy DataFrames."""

    quarantine: DataFrame
    stores: DataFrame
    suppliers: DataFrame
    products: DataFrame
    customers: DataFrame
    sales: DataFrame


def screen(built: Built) -> ScreenedDimensions:
    return screen_dimensions(built.stores, built.suppliers, built.products, built.customers)


def quarantine_of(screened: list[Screened]) -> DataFrame:
    """The quarantined rows of several tables, counted per key and reason."""
    return reduce(DataFrame.unionByName, [s.quarantined() for s in screened]).select(*QUARANTINE_COLUMNS)


def plan_load(built: Built) -> Plan:
    """Screen dimensions (parents first), then the transactions of kept customers."""
    dims = screen(built)
    kept_customers = dims.customers.kept()
    kept_products = dims.products.kept()
    tx = screen_transactions(built.transactions, kept_customers, kept_products)
    return Plan(
        quarantine=quarantine_of([*dims.all(), tx]),
        stores=dims.stores.kept(),
        suppliers=dims.suppliers.kept(),
        products=kept_products,
        customers=kept_customers,
        sales=fact_from_screened(tx),
    )


def plan_from_feeds(feeds: Feeds) -> Plan:
    """The load plan straight from the feeds, without writing anything."""
    return plan_load(
        build_all(
            stage_customers(feeds.customers),
            stage_products(feeds.products),
            stage_transaction_lines(feeds.transactions),
        )
    )


def write_staging(warehouse: Warehouse, feeds: Feeds) -> None:
    """Write the staging tables.

    ``transaction_lines`` keeps one parsed row per landed line with its file, line
    number and arrival time; ``staging_transactions`` shows five columns of the same files.
    """
    warehouse.write_all(
        {
            "staging_customers": stage_customers(feeds.customers),
            "staging_products": stage_products(feeds.products),
            "transaction_lines": stage_transaction_lines(feeds.transactions),
        }
    )
    warehouse.drop("staging_transactions")
    warehouse.register("staging_transactions", warehouse.table_folder("transaction_lines"))


def products_in_doubt(built: Built) -> DataFrame:
    """Ids of sold products that no product row has, and of products whose store is missing."""
    sold = built.transactions.select("product_id").where("product_id is not null").distinct()
    unknown = sold.join(built.products, "product_id", "left_anti")
    homeless = built.products.where("store_id is not null").join(built.stores, "store_id", "left_anti")
    return unknown.union(homeless.select("product_id")).distinct()


def check_tables(warehouse: Warehouse, built: Built) -> dict[str, DataFrame]:
    """The three check reports over the tables as built.

    The fact is only built for sales that can break a reference or overflow. Its customers are known ones
    by construction, so the other references depend on the product alone; no sale can overflow that would
    not at the highest price.
    """
    doubtful = warehouse.write("products_in_doubt", products_in_doubt(built))
    narrow = build_sales_fact(built.transactions.join(doubtful, "product_id", "left_semi"), built.customers, built.products)
    highest = built.products.agg(F.max(F.abs("product_price"))).first()[0]
    large = built.transactions.where(money_overflows(F.col("quantity") * F.lit(highest).cast("decimal(10,2)")))
    priced = priced_sales(large, built.customers, built.products).select(*[c for c in narrow.columns if c != "total_sale"], "amount")
    return {
        "check_primary_keys": check_primary_keys(
            built.stores, built.suppliers, built.products, built.customers, built.transactions
        ),
        "check_foreign_keys": check_foreign_keys(built.products, built.stores, built.suppliers, built.customers, narrow),
        "check_column_rules": check_column_rules(
            built.stores, built.suppliers, built.products, built.customers, built.transactions, priced
        ),
    }


def warehouse_batch_load(
    spark: SparkSession, feeds: Feeds, root: str, database: str, with_checks: bool = True, source: str | None = None
) -> Warehouse:
    """Run the whole load into ``database`` and return the warehouse.

    What an earlier load stored stays in force until this one is complete. ``source`` is the feeds'
    fingerprint, where the caller already has it.
    """
    warehouse = Warehouse.new(spark, root, database)
    warehouse.declare_tables()
    write_staging(warehouse, feeds)
    built = build_all(
        warehouse.table("staging_customers"),
        warehouse.table("staging_products"),
        warehouse.table("transaction_lines"),
    )
    built = replace(built, transactions=warehouse.keep_aside("distinct_transactions", built.transactions))
    dims = screen(built)
    # Checks and kept dimensions read only the staging tables, so they are written as concurrent jobs.
    independent = check_tables(warehouse, built) if with_checks else {}
    independent |= {s.table_name: s.kept() for s in dims.all()}
    warehouse.write_all(independent)
    # Transactions are screened over the stored dimensions, once for both the quarantine and the fact.
    keys = warehouse.table("check_primary_keys") if with_checks else None
    tx = screen_transactions(built.transactions, warehouse.table("customers"), warehouse.table("products"), keys)
    stored = Screened(tx.table_name, tx.key, warehouse.write("screened_transactions", tx.rows))
    warehouse.discard("distinct_transactions")
    warehouse.write_all({"quarantine": quarantine_of([*dims.all(), stored]), "sales": fact_from_screened(stored)})
    warehouse.mark(source or fingerprint(feeds))
    return warehouse


def open_or_load(spark: SparkSession, feeds: Feeds, root: str, database: str) -> tuple[Warehouse, bool]:
    """The stored warehouse if it comes from exactly these feeds, else a new load, and whether it was loaded now."""
    source = fingerprint(feeds)
    warehouse = Warehouse.stored(spark, root, database, source)
    if warehouse is not None:
        return warehouse, False
    return warehouse_batch_load(spark, feeds, root, database, source=source), True


def reset_warehouse(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Drop the warehouse with everything in it, recreate it with its eight tables, and list their columns."""
    return Warehouse.reset(spark, root, database).declare_tables()


def warehouse_batch_load_strict(
    spark: SparkSession, feeds: Feeds, root: str, database: str
) -> tuple[Warehouse | None, DataFrame]:
    """Load only when nothing would be quarantined.

    The quarantine is computed from the feeds before anything is written. When it has
    rows, no table is written, the warehouse stays as it was, and the violations are
    returned with ``None``; otherwise the load runs and an empty violation list returns.
    """
    violations = plan_from_feeds(feeds).quarantine
    if violations.limit(1).count() > 0:
        return None, violations
    warehouse = warehouse_batch_load(spark, feeds, root, database)
    return warehouse, warehouse.table("quarantine")


def load_audit_counts(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Transaction lines at each stage of the load, from landed lines to stored sales."""
    landed = feeds.transactions
    staging = warehouse.table("transaction_lines")
    staged = staging.select(*STAGED_TRANSACTION_COLUMNS).distinct()
    kept_customers = warehouse.table("customers").select("customer_id")
    no_known = staged.join(kept_customers, "customer_id", "left_anti")
    quarantined = warehouse.table("quarantine").where(F.col("table_name") == "transactions")
    stages = [
        ("landed", landed.select(F.count(F.lit(1)).alias("n"))),
        ("lines", staging.select(F.count(F.lit(1)).alias("n"))),
        ("staged_rows", staged.select(F.count(F.lit(1)).alias("n"))),
        ("no_known_customer", no_known.select(F.count(F.lit(1)).alias("n"))),
        ("quarantined", quarantined.select(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n"))),
        ("loaded", warehouse.table("sales").select(F.count(F.lit(1)).alias("n"))),
    ]
    out = None
    for name, df in stages:
        part = df.select(F.lit(name).alias("stage"), F.col("n").cast("bigint").alias("n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def preview(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """At most ``n`` rows of each star table, named by table and key."""
    keys = {
        "customers": "customer_id",
        "products": "product_id",
        "suppliers": "supplier_id",
        "stores": "store_id",
        "sales": "order_id",
    }
    out = None
    for table, key in keys.items():
        part = (
            warehouse.table(table)
            .orderBy(key)
            .limit(n)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"))
        )
        out = part if out is None else out.unionByName(part)
    return out
