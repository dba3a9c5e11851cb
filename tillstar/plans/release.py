"""Bring back what a load quarantined for conflicting master records.

Rows that share an id become one record, so the stores, products and customers that had several versions
can join the dimensions, and with them the sales that they cost. Three tables are written in an order that
makes a run which was cut short repeatable: dimensions, then sales, then the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.quality import fact_from_screened, screen_dimensions, screen_transactions
from tillstar.plans.batch_load import Built
from tillstar.plans.load_sql import WAREHOUSE_LOAD_CTES
from tillstar.sources.warehouse import Warehouse

RELEASED = "released_sales"
KEYS = {"stores": "store_id", "suppliers": "supplier_id", "products": "product_id", "customers": "customer_id"}


def merged_records(rows: DataFrame, key: str) -> DataFrame:
    """One row per non-null ``key``; every other column has its least non-null value.

    Text compares in binary order, and each column is taken by itself, so a record may mix its versions.
    """
    least = [F.min(c).alias(c) for c in rows.columns if c != key]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*least).select(*rows.columns)


def release_quarantine(warehouse: Warehouse, built: Built) -> DataFrame:
    """Merge conflicting master records, add the sales that this makes valid, and return the whole fact.

    ``built`` holds the tables as built from staging. Column rules and references still hold for merged
    records. Stored sales stay as they are; only staged transactions that are not stored are screened again.
    ``released`` tells the sales that this or an earlier release added. The quarantine loses the entries of
    all keys that are stored now; the others keep their first reason. A second run adds nothing.
    """
    merged = screen_dimensions(*(merged_records(getattr(built, table), key) for table, key in KEYS.items()))
    warehouse.write_all({s.table_name: s.kept() for s in merged.all()})

    stored = warehouse.table("sales").select("order_id")
    waiting = built.transactions.join(stored, "order_id", "left_anti")
    found = fact_from_screened(screen_transactions(waiting, warehouse.table("customers"), warehouse.table("products")))
    if warehouse.has(RELEASED):
        found = found.checkpoint()
        found = found.union(warehouse.table(RELEASED).join(found, "order_id", "left_anti").select(*found.columns))
    released = warehouse.write(RELEASED, found)
    warehouse.append("sales", released.join(stored, "order_id", "left_anti"))

    keys = [warehouse.table(t).select(F.lit(t).alias("table_name"), F.col(k).cast("bigint").alias("key_value")) for t, k in KEYS.items()]
    keys.append(released.select(F.lit("transactions").alias("table_name"), F.col("order_id").cast("bigint").alias("key_value")))
    now_stored = keys[0]
    for more in keys[1:]:
        now_stored = now_stored.union(more)
    warehouse.write("quarantine", warehouse.table("quarantine").join(now_stored, ["table_name", "key_value"], "left_anti").select("table_name", "key_value", "reason", "n_rows"))

    added = released.select("order_id", F.lit(True).alias("released"))
    sales = warehouse.table("sales")
    return sales.join(added, "order_id", "left").select(*sales.columns, F.coalesce("released", F.lit(False)).alias("released"))


QUARANTINE_RELEASE_SQL = (
    WAREHOUSE_LOAD_CTES
    + """
, known_stores AS (SELECT store_id FROM built_stores GROUP BY 1 HAVING length(min(store_name)) <= 255),
known_customers AS (SELECT customer_id FROM built_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING length(min(customer_name)) <= 255),
one_product AS (
    SELECT product_id, min(product_name) AS product_name, min(product_price) AS product_price, min(supplier_id) AS supplier_id, min(store_id) AS store_id
    FROM built_products WHERE product_id IS NOT NULL GROUP BY 1
),
known_products AS (
    SELECT * FROM one_product WHERE length(product_name) <= 255 AND product_price IS NOT NULL
      AND (store_id IS NULL OR store_id IN (SELECT store_id FROM known_stores))
      AND (supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM suppliers))
)
SELECT *, false AS released FROM sales
UNION ALL
SELECT s.order_id, s.order_date, s.customer_id, s.product_id, p.store_id, s.quantity,
    CAST(CASE WHEN s.product_id IS NULL THEN 0 ELSE s.quantity * p.product_price END AS DECIMAL(10,2)), true
FROM staged s LEFT JOIN known_products p ON s.product_id = p.product_id
WHERE s.order_id NOT IN (SELECT order_id FROM sales) AND s.order_id NOT IN (SELECT order_id FROM repeated_orders)
  AND s.customer_id IN (SELECT customer_id FROM known_customers) AND (s.product_id IS NULL OR p.product_id IS NOT NULL)
  AND s.order_date IS NOT NULL AND s.quantity IS NOT NULL AND coalesce(abs(s.quantity * p.product_price) <= 99999999.99, true)
"""
)
