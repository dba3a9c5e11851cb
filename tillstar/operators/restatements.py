"""How the reported revenue of past months changed as late and corrected transactions came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import month_label
from tillstar.plans.load_sql import WAREHOUSE_LOAD_CTES

VERSION = ["received_at", "feed_file", "line_no"]


def revenue_restatements(versions: DataFrame) -> DataFrame:
    """Revenue per sale month at every month end at which it differs from the month end before.

    ``versions`` are the valid lines of the orders, of which the last one received stands. An order counts in
    a report with its last version of that month or before, so a report differs from the one before by the
    orders with a version in its month alone: each adds its new total and takes back its former one, which
    may lie in another sale month. No report is computed as a whole, and an order with very many versions is
    first reduced to one a month.
    """
    report = month_label("received_at").alias("report_month")
    last = F.max(F.struct(*VERSION, month_label("order_date").alias("sale_month"), "total_sale")).alias("last")
    monthly = versions.groupBy("order_id", report).agg(last).select("order_id", "report_month", "last.sale_month", "last.total_sale")
    before = F.lag(F.struct("sale_month", "total_sale")).over(Window.partitionBy("order_id").orderBy("report_month"))
    now, former = "struct(sale_month, cast(total_sale AS decimal(11,2)) AS amount)", "struct(before.sale_month, cast(-before.total_sale AS decimal(11,2)) AS amount)"
    moves = monthly.withColumn("before", before).select("report_month", F.explode(F.expr(f"array({now}, {former})")).alias("move"))
    changes = (
        moves.where("move.sale_month is not null").groupBy("move.sale_month", "report_month")
        .agg(F.sum("move.amount").cast("decimal(20,2)").alias("change")).where("change <> 0")
    )
    so_far = F.sum("change").over(Window.partitionBy("sale_month").orderBy("report_month")).cast("decimal(20,2)")
    return changes.select("sale_month", "report_month", so_far.alias("revenue"), "change")


# Every report in full, each compared with the one before.
REVENUE_RESTATEMENTS_SQL = (
    WAREHOUSE_LOAD_CTES
    + """
, valid AS (
    SELECT l.order_id, l.received_at, l.feed_file, l.line_no, strftime(l.order_date, '%Y-%m') AS sale_month,
        CASE WHEN l.product_id IS NULL THEN 0 ELSE l.quantity * p.product_price END AS total
    FROM parsed l LEFT JOIN products p ON l.product_id = p.product_id
    WHERE l.order_id IS NOT NULL AND l.order_date IS NOT NULL AND l.quantity IS NOT NULL
      AND l.customer_id IN (SELECT customer_id FROM customers)
      AND (l.product_id IS NULL OR (p.product_id IS NOT NULL AND abs(l.quantity * p.product_price) <= 99999999.99))
),
reports AS (SELECT DISTINCT strftime(received_at, '%Y-%m') AS report_month FROM parsed),
standing AS (
    SELECT report_month, sale_month, total FROM reports JOIN valid ON strftime(received_at, '%Y-%m') <= report_month
    QUALIFY row_number() OVER (PARTITION BY report_month, order_id ORDER BY received_at DESC, feed_file DESC, line_no DESC) = 1
),
summed AS (SELECT report_month, sale_month, sum(total) AS revenue FROM standing GROUP BY ALL),
filled AS (
    SELECT sale_month, report_month, coalesce(revenue, 0) AS revenue
    FROM (SELECT DISTINCT sale_month FROM valid) CROSS JOIN reports LEFT JOIN summed USING (sale_month, report_month)
)
SELECT sale_month, report_month, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(change AS DECIMAL(20,2)) AS change
FROM (SELECT *, revenue - coalesce(lag(revenue) OVER (PARTITION BY sale_month ORDER BY report_month), 0) AS change FROM filled)
WHERE change <> 0
"""
)
