"""Column expressions shared by the jobs."""

from tillstar.functions.arithmetic import percent_change, round_ratio
from tillstar.functions.calendar import day_type, half_year, month_label, season, year_range, year_text
from tillstar.functions.cleansing import (
    money_overflows,
    name_too_long,
    normalise_gender,
    parse_int,
    parse_long,
    parse_order_date,
    parse_price,
    to_money,
    trim_spaces,
    trim_to_null,
)

__all__ = [
    "day_type",
    "half_year",
    "money_overflows",
    "month_label",
    "name_too_long",
    "normalise_gender",
    "parse_int",
    "parse_long",
    "parse_order_date",
    "parse_price",
    "percent_change",
    "round_ratio",
    "season",
    "to_money",
    "trim_spaces",
    "trim_to_null",
    "year_range",
    "year_text",
]
