"""Monthly revenue of each store for the next half year, from grouped sums of its past sales.

A store's forecast is its level times the season times the trend. The level is what the store sold in
the last twelve months. Season and trend are those of the whole chain, as one store's months are too
few to tell them from chance: the share of a year's revenue that falls into a calendar month, and the
growth from one year to the next, carried on month by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = 6


def _month_number(ts) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _factors(chain: dict[int, float], first: int) -> list[float]:
    """What part of the past year's revenue to expect in each month from ``first`` on.

    ``chain`` has the chain's revenue by months before ``first``, 0 being the month just before.
    """
    last, before = sum(v for m, v in chain.items() if m < 12), sum(v for m, v in chain.items() if m >= 12)
    trend = last / before if len(chain) == 24 and last > 0 and before > 0 else 1.0
    usual, factors = (last + before) / max(len(chain), 1), []
    for ahead in range(MONTHS):
        same = [v for m, v in chain.items() if (m + 1 + ahead) % 12 == 0]
        share = sum(same) / len(same) / usual if same and usual > 0 else 1.0
        # The past year's middle lies six and a half months before the first month of the forecast.
        factors.append(share / 12 * trend ** ((ahead + 6.5) / 12))
    return factors


def store_revenue_forecast(sales: DataFrame, start: str = "2020-07") -> DataFrame:
    """Forecast and actual revenue of every store with sales before month ``start``, for six months from then.

    Only sales before ``start`` are learned from. A calendar month without past sales anywhere counts as
    a twelfth of a year; without a second year of history there is no trend. Sales without a store are
    left out.
    """
    year, month = (int(x) for x in start.split("-"))
    first = year * 12 + month - 1
    monthly = sales.where("store_id is not null").groupBy("store_id", _month_number("order_date").alias("month")).agg(F.sum("total_sale").alias("revenue"))
    past = monthly.where(F.col("month") < first)
    back = first - 1 - F.col("month")
    level = past.groupBy("store_id").agg(F.coalesce(F.sum(F.when(back < 12, F.col("revenue"))), F.lit(0)).cast("double").alias("level"))
    # The chain's last two years: at most 24 sums.
    chain = past.groupBy("month").agg(F.sum("revenue").cast("double").alias("revenue")).where(back < 24).collect()
    factors = _factors({first - 1 - r.month: r.revenue for r in chain}, first)
    ahead = level.withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(first + MONTHS - 1))))
    planned = ahead.join(monthly, ["store_id", "month"], "left")
    factor = F.element_at(F.array(*[F.lit(f) for f in factors]), F.col("month") - first + 1)
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return planned.select(
        "store_id", label.alias("month"), F.greatest(F.col("level") * factor, F.lit(0.0)).cast("decimal(20,2)").alias("forecast"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("actual"),
    )
