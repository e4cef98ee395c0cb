"""Typed arithmetic and lenient parsing of numbers and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.config import MONEY, RATIO

# yyyy-M-d or yyyy/M/d, optionally followed by a time of day.
_DATE_TEXT = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?$"


def money(col: Column) -> Column:
    """Cast to the money type, rounding half up to six places."""
    return col.cast(MONEY)


def ratio(col: Column) -> Column:
    return col.cast(RATIO)


def scaled(amount: Column, rate: Column) -> Column:
    """amount x rate as money; null when either is null."""
    return money(amount * rate)


def parse_amount_text(col: Column) -> Column:
    """Number from text with thousands separators; null when unparsable."""
    return F.regexp_replace(col, ",", "").try_cast(MONEY)


def parse_date_text(col: Column) -> Column:
    """Date from 'yyyy-M-d' or 'yyyy/M/d' text with an optional time; null otherwise."""
    year = F.regexp_extract(col, _DATE_TEXT, 1)
    month = F.regexp_extract(col, _DATE_TEXT, 2)
    day = F.regexp_extract(col, _DATE_TEXT, 3)
    joined = F.concat_ws("-", year, month, day)
    return F.when(col.rlike(_DATE_TEXT), F.try_to_date(joined, "y-M-d"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is zero or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
