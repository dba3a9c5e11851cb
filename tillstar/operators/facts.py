"""The narrow sales fact as the warehouse script builds it, without any quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.cleansing import to_money


def sale_total() -> Column:
    """The total of a checked sale from its ``amount``; 0 for a sale without a product."""
    return F.when(F.col("product_id").isNull(), F.lit(0).cast("decimal(10,2)")).otherwise(to_money("amount"))


def priced_sales(transaction_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of known customers left-joined to every product row with their product id.

    A NULL customer never matches. A product id delivered several times yields one row
    per delivered product row, and an unknown or NULL product keeps the line with no
    price. Adds ``store_id`` and ``amount``, the exact quantity x price.
    """
    known = transaction_lines.join(customers.select("customer_id"), "customer_id", "left_semi")
    return known.join(products.select("product_id", "store_id", "product_price"), "product_id", "left").withColumn(
        "amount", F.col("quantity") * F.col("product_price")
    )


def build_sales_fact(transaction_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Narrow fact: transactions of known customers with store and total looked up.

    ``total_sale`` is quantity x price, or 0 when that is NULL (no match, NULL product,
    quantity or price) or does not fit DECIMAL(10,2).
    """
    rows = priced_sales(transaction_lines, customers, products)
    return rows.select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "store_id",
        "quantity",
        F.coalesce(to_money("amount"), F.lit(0).cast("decimal(10,2)")).alias("total_sale"),
    )
