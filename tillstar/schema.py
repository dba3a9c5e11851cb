"""Schemas of the feeds, the staging tables and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed files are read however old they are; by default a stream skips those older than a week.
ANY_AGE = "36500d"

# Raw feeds as landed (one Parquet table each).
CUSTOMER_FEED = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

PRODUCT_FEED = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
    ]
)

TRANSACTION_FEED = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("extra", T.StringType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# CSV files are mapped by position and every field is read as text first.
CUSTOMER_CSV = T.StructType([T.StructField(n, T.StringType()) for n in ("customer_id", "customer_name", "gender")])
PRODUCT_CSV = T.StructType([T.StructField(f.name, T.StringType()) for f in PRODUCT_FEED.fields])
TRANSACTION_CSV = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("order_id", "order_date", "product_id", "quantity", "customer_id", "extra")]
)

# Staging and warehouse column lists.
STAGED_TRANSACTION_COLUMNS = ["order_id", "order_date", "product_id", "quantity", "customer_id"]
LINE_KEY = ["feed_file", "line_no"]

SALES_COLUMNS = ["order_id", "order_date", "customer_id", "product_id", "store_id", "quantity", "total_sale"]

WIDE_SALES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_sale", T.DecimalType(10, 2)),
    ]
)
WIDE_SALES_COLUMNS = [f.name for f in WIDE_SALES.fields]

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(10,2)": T.DecimalType(10, 2),
}


def _struct(columns: str) -> T.StructType:
    """A schema from ``"name type, name type"`` using the simple types above."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(fields)


# Tables the warehouse declares on reset: three staging tables, four dimensions and
# the narrow fact, in creation order.
DECLARED_TABLES = {
    "staging_customers": "customer_id bigint, customer_name string, gender string",
    "staging_products": (
        "product_id bigint, product_name string, product_price string, supplier_id bigint, "
        "supplier_name string, store_id bigint, store_name string"
    ),
    "staging_transactions": (
        "order_id bigint, order_date timestamp_ntz, product_id bigint, quantity int, customer_id bigint"
    ),
    "stores": "store_id bigint, store_name string",
    "suppliers": "supplier_id bigint, supplier_name string",
    "products": (
        "product_id bigint, product_name string, product_price decimal(10,2), supplier_id bigint, store_id bigint"
    ),
    "customers": "customer_id bigint, customer_name string, gender string",
    "sales": (
        "order_id bigint, order_date timestamp_ntz, customer_id bigint, product_id bigint, store_id bigint, "
        "quantity int, total_sale decimal(10,2)"
    ),
}


def declared_schema(table: str) -> T.StructType:
    return _struct(DECLARED_TABLES[table])
