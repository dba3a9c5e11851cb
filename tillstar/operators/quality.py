"""Key, reference and column-rule checks, and the quarantine that enforces them.

Parquet tables accept anything, so the warehouse's constraints are checked as jobs:
each check returns the offending keys with a row count, and the quarantine removes the
offending rows before anything is written. Rows identical in all their table's columns
count once throughout.

Every check is a grouped aggregation (partial aggregation before the shuffle, so a hot
key costs one row per task, not one row per line) or an anti-join whose small side
adaptive execution broadcasts after measuring it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.cleansing import money_overflows, name_too_long
from tillstar.operators.facts import sale_total

# Reasons a row is kept out of the warehouse, in the order they are tested.
REPEATED_KEY = "repeated_key"
COLUMN_RULE = "column_rule"
ORPHAN = "orphan"

# Column rules checked by check_column_rules.
NULL_NAME = "null_name"
LONG_NAME = "long_name"
BAD_PRICE = "bad_price"
NULL_ORDER_DATE = "null_order_date"
NULL_QUANTITY = "null_quantity"
TOTAL_OVERFLOW = "total_overflow"

# Name column of each dimension.
NAME_COLUMNS = {
    "stores": "store_name",
    "suppliers": "supplier_name",
    "products": "product_name",
    "customers": "customer_name",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- primary keys ----------------------------------------------------------------------
def key_violations(table_name: str, rows: DataFrame, key: str) -> DataFrame:
    """Keys of ``rows``, all different, that are NULL or carried by two or more of them.

    All NULL keys form one row with a NULL key_value. Columns: table_name, key_value,
    n_rows (the number of rows carrying the key).
    """
    counted = (
        rows.groupBy(F.col(key).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counted.where(F.col("key_value").isNull() | (F.col("n_rows") >= 2)).select(
        F.lit(table_name).alias("table_name"), "key_value", "n_rows"
    )


def check_primary_keys(stores, suppliers, products, customers, transactions) -> DataFrame:
    """Null or repeated keys of the five keyed tables as built (before any quarantine).

    ``transactions`` are the distinct staged rows; equal rows of the other tables count once.
    """
    return _union(
        [
            key_violations("stores", stores.distinct(), "store_id"),
            key_violations("suppliers", suppliers.distinct(), "supplier_id"),
            key_violations("products", products.distinct(), "product_id"),
            key_violations("customers", customers.distinct(), "customer_id"),
            key_violations("transactions", transactions, "order_id"),
        ]
    )


# -- foreign keys ----------------------------------------------------------------------
def reference_violations(label: str, child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null references of ``child.column`` with no parent row, counted per value."""
    parents = parent.select(F.col(parent_key).alias(column))
    missing = child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return (
        missing.distinct()
        .groupBy(F.col(column).cast("bigint").alias("ref_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(label).alias("relationship"), "ref_value", "n_rows")
    )


def check_foreign_keys(products, stores, suppliers, customers, sales) -> DataFrame:
    """Dangling references across the warehouse's five relationships."""
    return _union(
        [
            reference_violations("products.supplier_id", products, "supplier_id", suppliers, "supplier_id"),
            reference_violations("products.store_id", products, "store_id", stores, "store_id"),
            reference_violations("sales.customer_id", sales, "customer_id", customers, "customer_id"),
            reference_violations("sales.product_id", sales, "product_id", products, "product_id"),
            reference_violations("sales.store_id", sales, "store_id", stores, "store_id"),
        ]
    )


# -- column rules ----------------------------------------------------------------------
def rule_violations(table_name: str, rows: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    """Rows of ``rows`` breaking any of ``rules`` (name -> predicate), counted per key and rule.

    One pass per table: each distinct row yields the names of the rules it breaks. Only rows that break one
    are shuffled.
    """
    broken = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]), lambda r: r.isNotNull())
    return (
        rows.where(_any_rule(rules))
        .distinct()
        .select(F.col(key).cast("bigint").alias("key_value"), F.explode(broken).alias("rule"))
        .groupBy("key_value", "rule")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table_name).alias("table_name"), "rule", "key_value", "n_rows")
    )


def name_rules(name_column: str) -> dict[str, Column]:
    return {NULL_NAME: F.col(name_column).isNull(), LONG_NAME: name_too_long(name_column)}


def transaction_rules() -> dict[str, Column]:
    return {NULL_ORDER_DATE: F.col("order_date").isNull(), NULL_QUANTITY: F.col("quantity").isNull()}


def check_column_rules(stores, suppliers, products, customers, transactions, priced_sales) -> DataFrame:
    """Missing required values, over-long names, failed price casts and total overflow.

    ``priced_sales`` are fact rows carrying ``amount``, the exact quantity x price; its
    overflow is reported under the transactions table with the order id.
    """
    product_rules = dict(name_rules("product_name"))
    product_rules[BAD_PRICE] = F.col("product_price").isNull()
    return _union(
        [
            rule_violations("stores", stores, "store_id", name_rules("store_name")),
            rule_violations("suppliers", suppliers, "supplier_id", name_rules("supplier_name")),
            rule_violations("products", products, "product_id", product_rules),
            rule_violations("customers", customers, "customer_id", name_rules("customer_name")),
            rule_violations("transactions", transactions, "order_id", transaction_rules()),
            rule_violations("transactions", priced_sales, "order_id", {TOTAL_OVERFLOW: money_overflows("amount")}),
        ]
    )


# -- quarantine --------------------------------------------------------------------------
@dataclass(frozen=True)
class Screened:
    """Distinct rows of a table with the first quarantine reason that applies (or NULL)."""

    table_name: str
    key: str
    rows: DataFrame

    def kept(self) -> DataFrame:
        return self.rows.where(F.col("reason").isNull()).drop("reason")

    def quarantined(self) -> DataFrame:
        return (
            self.rows.where(F.col("reason").isNotNull())
            .groupBy(F.col(self.key).cast("bigint").alias("key_value"), "reason")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(self.table_name).alias("table_name"), "key_value", "reason", "n_rows")
        )


def _repeated(key: str) -> Column:
    # Dimension keys are nearly unique, so a window per key never meets a hot partition.
    return F.col(key).isNull() | (F.count(F.lit(1)).over(Window.partitionBy(key)) >= 2)


def screen_dimension(table_name: str, rows: DataFrame, key: str, rule: Column, orphan: Column | None = None) -> Screened:
    """Distinct rows with reason repeated_key, then column_rule, then orphan."""
    reason = F.when(_repeated(key), F.lit(REPEATED_KEY)).when(rule, F.lit(COLUMN_RULE))
    if orphan is not None:
        reason = reason.when(orphan, F.lit(ORPHAN))
    return Screened(table_name, key, rows.distinct().withColumn("reason", reason))


def _any_rule(rules: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(p, F.lit(False)) for p in rules.values()])


@dataclass(frozen=True)
class ScreenedDimensions:
    stores: Screened
    suppliers: Screened
    products: Screened
    customers: Screened

    def all(self) -> list[Screened]:
        return [self.stores, self.suppliers, self.products, self.customers]


def screen_dimensions(stores, suppliers, products, customers) -> ScreenedDimensions:
    """Quarantine reasons for dimension rows; parents are screened before products."""
    s_stores = screen_dimension("stores", stores, "store_id", _any_rule(name_rules("store_name")))
    s_suppliers = screen_dimension("suppliers", suppliers, "supplier_id", _any_rule(name_rules("supplier_name")))
    kept_stores = s_stores.kept().select("store_id").withColumn("_store_kept", F.lit(True))
    kept_suppliers = s_suppliers.kept().select("supplier_id").withColumn("_supplier_kept", F.lit(True))
    product_rules = dict(name_rules("product_name"))
    product_rules[BAD_PRICE] = F.col("product_price").isNull()
    linked = products.distinct().join(kept_stores, "store_id", "left").join(kept_suppliers, "supplier_id", "left")
    orphan = (F.col("store_id").isNotNull() & F.col("_store_kept").isNull()) | (
        F.col("supplier_id").isNotNull() & F.col("_supplier_kept").isNull()
    )
    reason = (
        F.when(_repeated("product_id"), F.lit(REPEATED_KEY))
        .when(_any_rule(product_rules), F.lit(COLUMN_RULE))
        .when(orphan, F.lit(ORPHAN))
    )
    s_products = Screened(
        "products",
        "product_id",
        linked.select(*products.columns, reason.alias("reason")),
    )
    s_customers = screen_dimension("customers", customers, "customer_id", _any_rule(name_rules("customer_name")))
    return ScreenedDimensions(s_stores, s_suppliers, s_products, s_customers)


def repeated_order_ids(staged: DataFrame) -> DataFrame:
    """Order ids carried by two or more different staged rows (``order_id``, ``_repeated``).

    A grouped count with partial aggregation: a hot order id costs one row per task.
    """
    return (
        staged.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("order_id").isNotNull() & (F.col("_n") >= 2))
        .select("order_id", F.lit(True).alias("_repeated"))
    )


def screen_transactions(
    staged: DataFrame, kept_customers: DataFrame, kept_products: DataFrame, key_report: DataFrame | None = None
) -> Screened:
    """Staged rows of kept customers with their quarantine reason and looked-up price.

    Reasons, first match wins: a NULL or repeated order id (repeated_key); a NULL order
    date or quantity or an overflowing total (column_rule); a non-null product that is
    not kept (orphan). Rows of unknown or NULL customers are not screened: the load
    drops them without quarantine. Adds ``store_id`` and ``amount`` (quantity x price).
    ``key_report`` is the stored result of ``check_primary_keys``, which names the repeated order ids.
    """
    if key_report is None:
        repeated = repeated_order_ids(staged)
    else:
        found = key_report.where((F.col("table_name") == "transactions") & F.col("key_value").isNotNull())
        repeated = found.select(F.col("key_value").alias("order_id"), F.lit(True).alias("_repeated"))
    products = kept_products.select(
        "product_id", "product_price", "store_id", F.lit(True).alias("_product_kept")
    )
    customer_ids = kept_customers.select("customer_id")
    rows = (
        staged.join(customer_ids, "customer_id", "left_semi")
        .join(repeated, "order_id", "left")
        .join(products, "product_id", "left")
        .withColumn("amount", F.col("quantity") * F.col("product_price"))
    )
    reason = (
        F.when(F.col("order_id").isNull() | F.col("_repeated").isNotNull(), F.lit(REPEATED_KEY))
        .when(
            F.col("order_date").isNull() | F.col("quantity").isNull() | F.coalesce(money_overflows("amount"), F.lit(False)),
            F.lit(COLUMN_RULE),
        )
        .when(F.col("product_id").isNotNull() & F.col("_product_kept").isNull(), F.lit(ORPHAN))
    )
    return Screened(
        "transactions",
        "order_id",
        rows.select(*staged.columns, "store_id", "amount", reason.alias("reason")),
    )


def fact_from_screened(screened_transactions: Screened) -> DataFrame:
    """Narrow fact rows from the kept transactions: total 0 (and no store) for a NULL product."""
    kept = screened_transactions.kept()
    return kept.select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "store_id",
        "quantity",
        sale_total().alias("total_sale"),
    )
