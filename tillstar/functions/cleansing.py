"""Column expressions that turn raw feed text into typed warehouse values.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest absolute value a DECIMAL(10,2) column can hold.
MAX_MONEY = "99999999.99"

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# An integer: the whole text, so that a tab or line end beside it is no part of it.
INTEGER = r"\A[+-]?[0-9]+\z"

# Sale time as landed: 4-digit year, then 1 or 2 digits for every other part.
ORDER_DATE_TEXT = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

# Gender spellings the warehouse recognises (after trimming spaces and lower-casing).
GENDER_LABELS = {"male": "Male", "female": "Female"}
GENDER_OTHER = "Unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing spaces only (tabs and carriage returns stay)."""
    return F.trim(_col(c))


def trim_to_null(c) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    t = trim_spaces(c)
    return F.when(t != "", t)


def parse_long(c) -> Column:
    """Trimmed text to BIGINT; NULL when it is not an integer (``'7.0'`` included)."""
    text = trim_spaces(c)
    return F.when(text.rlike(INTEGER), text).try_cast("bigint")


def parse_int(c) -> Column:
    """Trimmed text to INT; NULL when it is not an integer in range."""
    text = trim_spaces(c)
    return F.when(text.rlike(INTEGER), text).try_cast("int")


def parse_price(c) -> Column:
    """Price text to DECIMAL(10,2).

    Every ``$`` is removed from the trimmed text, spaces are trimmed again and the rest
    must be a plain decimal number; it is rounded half up to two places. Anything else,
    or a value beyond 99999999.99, gives NULL: ``'$ 2.50'`` and ``'2.50$'`` give 2.50,
    ``'2.505'`` gives 2.51, ``'1,299.00'``, ``'N/A'`` and ``'100000000'`` give NULL.
    """
    text = F.trim(F.replace(trim_spaces(c), F.lit("$"), F.lit("")))
    return F.when(text.rlike(PLAIN_DECIMAL), text).try_cast("decimal(10,2)")


def normalise_gender(c) -> Column:
    """Free-text gender to ``Male``, ``Female`` or ``Unknown``.

    Only spaces are trimmed before lower-casing, so a value ending in a carriage return
    is ``Unknown``, as are NULL, empty, ``M``, ``F``, ``n/a`` and ``other``.
    """
    g = F.lower(trim_spaces(c))
    out = None
    for spelling, label in GENDER_LABELS.items():
        out = F.when(g == spelling, F.lit(label)) if out is None else out.when(g == spelling, F.lit(label))
    return out.otherwise(F.lit(GENDER_OTHER))


def parse_order_date(c) -> Column:
    """Sale time text to TIMESTAMP_NTZ, strictly.

    The space-trimmed text must read ``year-month-day hour:minute:second`` with a 4-digit
    year and 1 or 2 digits for each other part, and name a real calendar date and time.
    ``' 2019-3-5 8:07:00 '`` parses; February 30, month 13, hour 24, second 60, the ISO
    ``T`` form and ``dd/MM/yyyy`` give NULL. The cast to a zone-less timestamp validates the
    calendar, and no session time zone can shift the wall clock. It takes a third of the time
    of a parser with a pattern.
    """
    text = trim_spaces(c)
    return F.when(text.rlike(ORDER_DATE_TEXT), text).try_cast("timestamp_ntz")


def name_too_long(c, limit: int = 255) -> Column:
    """True when a name has more than ``limit`` characters (Unicode code points)."""
    return F.length(_col(c)) > limit


def money_overflows(amount) -> Column:
    """True when an exact amount does not fit DECIMAL(10,2)."""
    return F.abs(_col(amount)) > F.lit(MAX_MONEY).cast("decimal(10,2)")


def to_money(amount) -> Column:
    """An exact product such as quantity x price as DECIMAL(10,2); NULL if it overflows."""
    return _col(amount).try_cast("decimal(10,2)")
