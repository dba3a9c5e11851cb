"""Customers in a few segments by how recently, how often and for how much they bought.

The segments come from k-means over the logarithms of the three measures. Measures are held as whole
millionths and added up exactly, so the result depends neither on the order of rows nor on how they are
spread over tasks. The means are found over cells of nearly equal customers, which are far fewer than the
customers; then every customer goes to the nearest mean by its own measures.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["recency_days", "orders", "revenue"]
UNIT = 1_000_000
# Cells are a fiftieth of a standard deviation wide.
CELL = 50


def customer_measures(sales: DataFrame) -> DataFrame:
    """Days since the last order (up to the fact's latest order date), orders and revenue of every customer."""
    latest = sales.agg(F.max(F.to_date("order_date"))).first()[0]
    days = F.date_diff(F.lit(latest), F.max(F.to_date("order_date")))
    revenue = F.sum("total_sale").cast("decimal(20,2)")
    return sales.where("customer_id is not null").groupBy("customer_id").agg(days.alias("recency_days"), F.count("*").alias("orders"), revenue.alias("revenue"))


def _scaled(measured: DataFrame) -> DataFrame:
    """Adds ``x``, ``y`` and ``z``: ln(1 + measure), less its mean, in standard deviations (0 if constant)."""
    log = {f"_{m}": F.round(F.log1p(F.greatest(F.col(m), F.lit(0)).cast("double")) * UNIT).cast("long") for m in MEASURES}
    logs = measured.withColumns(log)
    sums = [F.sum(F.col(c).cast("decimal(20,0)") * power) for c in log for power in (F.lit(1), F.col(c).cast("decimal(17,0)"))]
    n, *found = logs.agg(F.count("*"), *sums).first()
    scaled = {}
    for axis, column, total, squares in zip("xyz", log, found[::2], found[1::2]):
        # Whole numbers up to here, so the variance is exact before its only division.
        spread = sqrt((n * int(squares) - int(total) ** 2) / n**2) if n else 0.0
        scaled[axis] = (F.col(column) - F.lit(int(total) / n)) / F.lit(spread) if spread else F.lit(0.0)
    return logs.withColumns(scaled).drop(*log)


def _nearest(means: list[tuple]) -> Column:
    """The number of the nearest mean; the first one if two are equally near."""
    far = [F.struct(sum((F.col(a) - F.lit(v)) ** 2 for a, v in zip("xyz", mean)).alias("far"), F.lit(i).alias("i")) for i, mean in enumerate(means)]
    return F.least(*far)["i"] if len(far) > 1 else F.lit(0)


def _means(cells: DataFrame, k: int, rounds: int) -> list[tuple]:
    """Means of at most ``k`` groups of ``cells(x, y, z, n)``, moved until they rest.

    They start on the line from old, rare and cheap to recent, frequent and dear customers.
    """
    means = [(-t, t, t) for t in ((2 * i + 1 - k) * 1.5 / k for i in range(k))]
    for _ in range(rounds):
        # Cells lie on a grid, so sums over their grid numbers are exact.
        sums = [F.sum(F.round(F.col(a) * CELL).cast("long") * F.col("n")).alias(a) for a in "xyz"]
        groups = cells.groupBy(_nearest(means).alias("i")).agg(F.sum("n").alias("n"), *sums).orderBy("i").collect()
        moved = [tuple(g[a] / g.n / CELL for a in "xyz") for g in groups]
        if not moved:
            return []
        rest = len(moved) == len(means) and max(abs(a - b) for old, new in zip(means, moved) for a, b in zip(old, new)) < 0.001
        means = moved
        if rest:
            break
    return means


def customer_segments(sales: DataFrame, k: int = 5, rounds: int = 100) -> DataFrame:
    """Every customer's measures and segment, from 1 for the highest mean revenue to at most ``k``.

    Customers with equal measures share a segment. Sales without a customer are left out; without any
    sales there are no rows. ``rounds`` bounds how often the means are moved, each time by one Spark job.
    """
    customers = _scaled(customer_measures(sales).checkpoint())
    cells = customers.groupBy(*[(F.round(F.col(a) * CELL) / CELL).alias(a) for a in "xyz"]).agg(F.count("*").alias("n")).checkpoint()
    means = _means(cells, k, rounds)
    if not means:
        return customers.select("customer_id", *MEASURES, F.lit(1).alias("segment"))
    grouped = customers.withColumn("nearest", _nearest(means))
    # At most k rows.
    by_revenue = Window.orderBy(F.desc("mean"), "nearest")
    ranks = grouped.groupBy("nearest").agg(F.avg("revenue").alias("mean")).select("nearest", F.row_number().over(by_revenue).alias("segment"))
    return grouped.join(F.broadcast(ranks), "nearest").select("customer_id", *MEASURES, "segment")
