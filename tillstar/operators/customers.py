"""Customers by the month of their first purchase, and how many of them come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arithmetic import round_ratio
from tillstar.functions.calendar import month_label
from tillstar.plans.load_sql import WAREHOUSE_LOAD_CTES


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Active customers and revenue per starting month and calendar months since then.

    Sales are added up per customer and month first, so a customer with very many sales weighs no
    more than one with a sale a month, and customers are counted without a distinct count. A sale
    with total 0 counts as a sale; sales without a customer belong to no cohort.
    """
    month = F.year("order_date") * 12 + F.month("order_date")
    monthly = sales.where("customer_id is not null").groupBy("customer_id", month.alias("month")).agg(F.min("order_date").alias("first"), F.sum("total_sale").alias("revenue"))
    starts = monthly.groupBy("customer_id").agg(F.min("month").alias("start"), F.min("first").alias("first"))
    active = (
        monthly.drop("first").join(starts, "customer_id")
        .groupBy(month_label("first").alias("cohort_month"), (F.col("month") - F.col("start")).cast("int").alias("months_later"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    )
    # Every customer of a cohort buys in its first month.
    cohorts = active.where("months_later = 0").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    retention = round_ratio(F.col("active_customers") * 100, F.col("cohort_customers"), 2, input_scale=0).cast("decimal(5,2)")
    return active.join(cohorts, "cohort_month").select(
        "cohort_month", "months_later", "cohort_customers", "active_customers", retention.alias("retention"), "revenue"
    )


COHORT_RETENTION_SQL = (
    WAREHOUSE_LOAD_CTES
    + """
, started AS (SELECT customer_id, date_trunc('month', min(order_date)) AS start FROM sales GROUP BY customer_id),
counted AS (SELECT start, count(*) AS cohort_customers FROM started GROUP BY start)
SELECT strftime(start, '%Y-%m') AS cohort_month, CAST(date_diff('month', start, date_trunc('month', order_date)) AS INTEGER) AS months_later,
    any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
    CAST(floor((count(DISTINCT customer_id) * 20000 + any_value(cohort_customers)) / (2 * any_value(cohort_customers))) / 100 AS DECIMAL(5,2)) AS retention,
    CAST(sum(total_sale) AS DECIMAL(20,2)) AS revenue
FROM sales JOIN started USING (customer_id) JOIN counted USING (start) GROUP BY 1, 2
"""
)
