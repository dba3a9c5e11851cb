"""Small feed folders built by the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from tillstar.schema import CUSTOMER_FEED, PRODUCT_FEED, TRANSACTION_FEED

T0 = dt.datetime(2021, 1, 1, 0, 0, 0)


def transaction_rows(lines, feed_file="landing/pos/f1.csv", start_line=2, received=None):
    """Feed rows from (order_id, order_date, product_id, quantity, customer_id, extra) tuples."""
    out = []
    for i, (order_id, order_date, product_id, quantity, customer_id, extra) in enumerate(lines):
        at = received[i] if received else T0 + dt.timedelta(minutes=i)
        out.append((order_id, order_date, product_id, quantity, customer_id, extra, feed_file, start_line + i, at))
    return out


def write_feeds(spark, customers, products, transactions) -> str:
    """Write the three feeds as Parquet tables into a new folder and return it."""
    folder = tempfile.mkdtemp(prefix="tillstar-feeds-")
    spark.createDataFrame(customers, CUSTOMER_FEED).coalesce(1).write.parquet(f"{folder}/customer_feed.parquet")
    spark.createDataFrame(products, PRODUCT_FEED).coalesce(1).write.parquet(f"{folder}/product_feed.parquet")
    spark.createDataFrame(transactions, TRANSACTION_FEED).coalesce(1).write.parquet(
        f"{folder}/transaction_feed.parquet"
    )
    return folder


# The seven-transaction example (made up for the tests).
GOLDEN_CUSTOMERS = [(1, "Cust One", "male"), (2, "Cust Two", " FEMALE "), (3, "Cust Three", "n/a")]
GOLDEN_PRODUCTS = [
    (10, " Pen ", "2.50$", 100, "Zeta", 1, "North"),
    (20, "Desk, oak", "$100.00", 100, "Acme", 1, "North"),
    (30, "Pen", "4.00", 200, "Borel", 2, "South"),
]
GOLDEN_LINES = [
    (1, "2019-01-05 10:00:00", 10, 2, 1, "x"),
    (2, "2019-01-05 15:30:00", 10, 4, 1, "x"),
    (3, "2019-01-07 09:00:00", 20, 1, 1, "x"),
    (4, "2019-07-01 12:00:00", 20, 2, 2, "x"),
    (5, "2019-12-29 08:00:00", 30, 5, 2, "x"),
    (6, "2020-02-03 08:00:00", 10, 1, 2, "x"),
    (7, "2019-03-01 08:00:00", 10, 1, 99, "x"),
]
