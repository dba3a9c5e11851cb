"""Exact decimal ratios with a single half-up rounding.

Spark divides decimals at a bounded scale and rounds there; rounding that quotient a
second time (for example to 4 places) can differ from rounding the exact ratio once.
These helpers compute the quotient with integer arithmetic in DECIMAL(38,0), so the
only rounding is the requested one. Overflow of DECIMAL(38,0) raises in ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _units(c, input_scale: int) -> Column:
    """A decimal with at most ``input_scale`` fractional digits as an integer count of units."""
    return (_col(c) * F.lit(10**input_scale)).cast(WIDE)


# Integral division of decimals returns BIGINT, so a quotient is found in two parts: multiples of this, and the rest.
PART = 10**12


def round_ratio(numerator, denominator, scale: int, input_scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``scale`` places.

    Both inputs are decimals or integers with at most ``input_scale`` fractional digits.
    With ``n`` and ``d`` the scaled integers, the rounded quotient is
    ``(2|n| + |d|) div (2|d|)``, an exact integral division, signed afterwards. The
    result is DECIMAL(38, scale); NULL when the denominator is NULL or zero.
    """
    n = _units(numerator, input_scale) * F.lit(10**scale).cast(WIDE)
    d = _units(denominator, input_scale)
    top, bottom = F.abs(n) * 2 + F.abs(d), F.abs(d) * 2
    divisor = F.nullif(bottom, F.lit(0).cast(WIDE))
    large = (divisor * F.lit(PART).cast(WIDE)).cast(WIDE)
    high = F.call_function("div", top, large).cast(WIDE)
    low = F.call_function("div", (top - high * large).cast(WIDE), divisor).cast(WIDE)
    q = (high * F.lit(PART).cast(WIDE) + low).cast(WIDE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    step = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale + 1},{scale})")
    value = (signed * step).cast(f"decimal(38,{scale})")
    return F.when(d != 0, value)


def percent_change(current, previous, scale: int) -> Column:
    """Signed percent change from ``previous`` to ``current``, rounded once to ``scale`` places.

    NULL when there is no previous value or it is zero.
    """
    return round_ratio((_col(current) - _col(previous)) * F.lit(100), previous, scale)
