"""Column expressions: cleansing, strict sale-time parsing and exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillstar.functions.cleansing import parse_int, parse_long
from tillstar.functions import normalise_gender, parse_order_date, parse_price, percent_change, round_ratio


def one_column(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_price_text(spark):
    values = ["2.50", "$2.50", "2.50$", "$ 2.50", " 2.50 ", "2.5", "2.505", "1,299.00", "N/A", "100000000", "", None, "-1.005"]
    got = one_column(spark, values, parse_price)
    expected = ["2.50", "2.50", "2.50", "2.50", "2.50", "2.50", "2.51", None, None, None, None, None, "-1.01"]
    assert got == [None if e is None else Decimal(e) for e in expected]


def test_gender_text(spark):
    values = ["male", " FEMALE ", "M", "F", "n/a", "other", "", None, "male\r", "Male"]
    assert one_column(spark, values, normalise_gender) == [
        "Male", "Female", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown", "Male"
    ]


def test_order_date_text(spark):
    values = [
        " 2019-3-5 8:07:00 ",
        "2019-02-30 10:00:00",
        "2019-13-01 10:00:00",
        "2019-03-05 24:00:00",
        "2019-03-05 10:00:60",
        "2019-03-05T08:07:00",
        "05/03/2019 08:07:00",
        "2020-02-29 23:59:59",
        "19-03-05 10:00:00",
        "",
        None,
    ]
    got = one_column(spark, values, parse_order_date)
    assert got == [
        dt.datetime(2019, 3, 5, 8, 7),
        None,
        None,
        None,
        None,
        None,
        None,
        dt.datetime(2020, 2, 29, 23, 59, 59),
        None,
        None,
        None,
    ]


def test_sale_times_are_parsed_once_and_without_a_pattern(spark):
    df = spark.createDataFrame([("2019-2-29 0:00:00",), ("2020-2-29 23:59:59",), ("0000-1-1 0:0:0",), ("2020-1-1 24:0:0",)], "t string")
    parsed = df.select(parse_order_date("t").alias("at"))
    assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString().lower()
    assert [r[0] for r in parsed.select(F.col("at").cast("string")).collect()] == [None, "2020-02-29 23:59:59", "0000-01-01 00:00:00", None]


def _expected_change(cur: Decimal, prev: Decimal, places: int):
    if prev == 0:
        return None
    exact = (cur - prev) * 100 / prev
    # Decimal division at high precision, then one half-up rounding away from zero.
    return exact.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2, allow_nan=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=40))
def test_percent_change_is_rounded_once(spark, pairs):
    import decimal

    decimal.getcontext().prec = 60
    df = spark.createDataFrame([(a, b) for a, b in pairs], "cur decimal(20,2), prev decimal(20,2)")
    got = [r[0] for r in df.select(percent_change(F.col("cur"), F.col("prev"), 4)).collect()]
    assert got == [_expected_change(a, b, 4) for a, b in pairs]


def test_ratio_near_half_boundaries(spark):
    import decimal

    decimal.getcontext().prec = 60
    rows = [(Decimal("1.00"), 8), (Decimal("-1.00"), 8), (Decimal("0.01"), 3), (Decimal("2.00"), 3), (Decimal("0.05"), 1)]
    df = spark.createDataFrame(rows, "s decimal(20,2), n bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("s"), F.col("n"), 6)).collect()]
    expected = [(s / n).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) for s, n in rows]
    assert got == expected


def test_numbers_with_tabs_or_line_ends_are_no_numbers(spark):
    df = spark.createDataFrame([("12",), (" 12 ",), ("12\r",), ("12\t",), ("12\n",), ("7.0",)], "t string")
    got = df.select(parse_int("t"), parse_long("t"), parse_price("t")).collect()
    assert [r[0] for r in got] == [r[1] for r in got] == [12, 12, None, None, None, None]
    assert [r[2] for r in got] == [12, 12, None, None, None, 7]


def test_very_large_ratios_are_exact(spark):
    df = spark.createDataFrame([(Decimal("123456789012345678.91"), Decimal("0.07")), (Decimal("-99999999999999.99"), Decimal("0.01")), (Decimal("1.00"), Decimal("0.00"))], "a decimal(20,2), b decimal(20,2)")
    got = [r[0] for r in df.select(round_ratio("a", "b", 4)).collect()]
    assert got == [Decimal("1763668414462081127.2857"), Decimal("-9999999999999999.0000"), None]
