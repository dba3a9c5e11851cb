"""Why two sales facts from the same feeds differ, and what a quarantined store takes along."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.quality import ORPHAN
from tillstar.plans.load_sql import WAREHOUSE_LOAD_CTES

COMPARED = ["order_date", "customer_id", "product_id", "store_id", "quantity", "total_sale"]


def compare_facts(batch: DataFrame, stream: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Orders that only one of the facts holds, or that they hold with different values, and the reason.

    The batch load stores sales without a product, the stream does not (``unmatched_product``). What only
    the stream has was quarantined, for the reason given there, or has no known customer.
    """
    sides = [f.select("order_id", F.struct(*COMPARED).alias(name)) for f, name in ((batch, "batch"), (stream, "stream"))]
    different = sides[0].join(sides[1], "order_id", "full").where(~F.col("batch").eqNullSafe(F.col("stream")))
    kept_out = quarantine.where("table_name = 'transactions' and key_value is not null").select(F.col("key_value").alias("order_id"), F.col("reason").alias("kept_out"))
    reason = F.when(F.col("batch").isNotNull() & F.col("stream").isNotNull(), "different_values").when(F.col("stream").isNull(), "unmatched_product")
    return different.join(kept_out, "order_id", "left").select(
        "order_id", F.col("batch.total_sale").alias("batch_total"), F.col("stream.total_sale").alias("stream_total"),
        reason.otherwise(F.coalesce("kept_out", F.lit("no_known_customer"))).alias("reason"),
    )


def quarantine_cascade(quarantine: DataFrame, products: DataFrame, screened_transactions: DataFrame) -> DataFrame:
    """Each quarantined store with the products it orphans and the orders that these orphan.

    ``products`` are those built from the feed, before any was left out. Rows quarantined for another
    reason of their own are not the store's doing.
    """
    listed = lambda table: quarantine.where((F.col("table_name") == table) & F.col("key_value").isNotNull())
    stores = listed("stores").withColumn("store_id", F.col("key_value"))
    belongs = products.select("store_id", "product_id").distinct()
    lost = listed("products").where(F.col("reason") == ORPHAN).join(belongs.withColumnRenamed("product_id", "key_value"), "key_value")
    lost = lost.join(stores.select("store_id").distinct(), "store_id", "left_semi")
    sold = screened_transactions.where(F.col("reason") == ORPHAN).select("product_id", F.col("order_id").alias("key_value")).distinct()
    products_of = lost.select("store_id", F.col("key_value").alias("product_id"))
    orders = listed("transactions").where(F.col("reason") == ORPHAN).join(sold.join(products_of, "product_id"), "key_value")
    columns = ["store_id", "table_name", "key_value", "reason", "n_rows"]
    return reduce(DataFrame.union, [rows.select(columns) for rows in (stores, lost, orders)])


QUARANTINE_CASCADE_SQL = (
    WAREHOUSE_LOAD_CTES
    + """
, bad AS (SELECT DISTINCT store_id FROM stores_q WHERE reason IS NOT NULL AND store_id IS NOT NULL),
lost AS (SELECT product_id, store_id FROM products_q WHERE reason = 'orphan' AND store_id IN (SELECT store_id FROM bad)),
moved AS (SELECT order_id, store_id FROM (SELECT order_id, product_id FROM tx_q WHERE reason = 'orphan') t JOIN lost USING (product_id))
SELECT key_value AS store_id, table_name, key_value, reason, n_rows FROM quarantine WHERE table_name = 'stores' AND key_value IS NOT NULL
UNION ALL SELECT l.store_id, table_name, key_value, reason, n_rows FROM quarantine q JOIN lost l
    ON q.table_name = 'products' AND q.reason = 'orphan' AND q.key_value = l.product_id
UNION ALL SELECT m.store_id, table_name, key_value, reason, n_rows FROM quarantine q JOIN moved m
    ON q.table_name = 'transactions' AND q.reason = 'orphan' AND q.key_value = m.order_id
"""
)
