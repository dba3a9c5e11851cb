"""Calendar buckets computed from a sale time; the warehouse has no date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasons by month number (meteorological, northern hemisphere).
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}

# Spark's dayofweek numbers Sunday 1 through Saturday 7.
WEEKEND_DAYS = (1, 7)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(ts) -> Column:
    """``yyyy-MM`` text of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def year_text(ts) -> Column:
    """Calendar year as 4-digit text."""
    return F.date_format(_col(ts), "yyyy")


def day_type(ts) -> Column:
    """``Weekend`` for Saturday and Sunday, ``Weekday`` otherwise."""
    return F.when(F.dayofweek(_col(ts)).isin(*WEEKEND_DAYS), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def season(ts) -> Column:
    """Season of the sale's month; years are pooled (December and January share Winter)."""
    m = F.month(_col(ts))
    out = None
    for name, months in SEASON_MONTHS.items():
        out = F.when(m.isin(*months), F.lit(name)) if out is None else out.when(m.isin(*months), F.lit(name))
    return out


def half_year(ts) -> Column:
    """``H1`` for January to June, ``H2`` otherwise."""
    return F.when(F.month(_col(ts)).between(1, 6), F.lit("H1")).otherwise(F.lit("H2"))


def year_range(ts, year: int) -> Column:
    """``ts`` falls in calendar ``year``, written as a half-open range so Parquet can prune it."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    c = _col(ts)
    return (c >= start) & (c < end)
