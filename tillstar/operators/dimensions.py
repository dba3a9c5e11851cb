"""Dimension builds from the staging tables.

These follow the warehouse script literally: stores are distinct (id, name) pairs,
suppliers keep their alphabetically least name, and products and customers are cleaned
but neither de-duplicated nor filtered. Key problems are left for the quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.cleansing import normalise_gender, parse_price


def build_stores(staging_products: DataFrame) -> DataFrame:
    """Distinct (store_id, store_name) pairs with a non-null id; names compare exactly."""
    return staging_products.where(F.col("store_id").isNotNull()).select("store_id", "store_name").distinct()


def build_suppliers(staging_products: DataFrame) -> DataFrame:
    """One row per non-null supplier id with the least of its names in code-point order."""
    return (
        staging_products.where(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(F.min("supplier_name").alias("supplier_name"))
    )


def build_products(staging_products: DataFrame) -> DataFrame:
    """Products with the price text cleaned into DECIMAL(10,2); every row is kept."""
    return staging_products.select(
        "product_id",
        "product_name",
        parse_price("product_price").alias("product_price"),
        "supplier_id",
        "store_id",
    )


def build_customers(staging_customers: DataFrame) -> DataFrame:
    """Customers with gender mapped to Male, Female or Unknown; every row is kept."""
    return staging_customers.select(
        "customer_id",
        "customer_name",
        normalise_gender("gender").alias("gender"),
    )
