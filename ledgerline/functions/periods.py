"""Accounting periods as predicates on a date column.

Periods are whole calendar months.  A selection of months becomes a small
set of half-open date ranges with literal bounds, so Catalyst pushes it into
the Parquet scan (row-group and partition pruning) instead of filtering rows
after the read.  Nothing here reads the clock: "last month" takes an
explicit as-of date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MonthLike = "str | dt.date"


def parse_month(value) -> dt.date:
    """First day of a month given as 'yyyy-MM', 'yyyy-MM-dd', a date or (year, month)."""
    if isinstance(value, dt.datetime):
        return dt.date(value.year, value.month, 1)
    if isinstance(value, dt.date):
        return value.replace(day=1)
    if isinstance(value, tuple):
        year, month = value
        return dt.date(int(year), int(month), 1)
    text = str(value).strip()
    parts = text.replace("/", "-").split("-")
    return dt.date(int(parts[0]), int(parts[1]), 1)


def add_months(month: dt.date, n: int) -> dt.date:
    index = month.year * 12 + (month.month - 1) + n
    return dt.date(index // 12, index % 12 + 1, 1)


def month_span(start, end) -> list[dt.date]:
    """Every month from start to end inclusive; empty when start is after end."""
    first, last = parse_month(start), parse_month(end)
    months = []
    current = first
    while current <= last:
        months.append(current)
        current = add_months(current, 1)
    return months


def year_to_date(year: int, month: int) -> list[dt.date]:
    return month_span(dt.date(year, 1, 1), dt.date(year, month, 1))


def previous_month(as_of: dt.date) -> list[dt.date]:
    """The calendar month before the month of ``as_of``."""
    return [add_months(parse_month(as_of), -1)]


def month_runs(months: Iterable) -> list[tuple[dt.date, dt.date]]:
    """Collapse months into contiguous runs of [first day, first day after)."""
    ordered = sorted({parse_month(m) for m in months})
    runs: list[tuple[dt.date, dt.date]] = []
    for m in ordered:
        if runs and runs[-1][1] == m:
            runs[-1] = (runs[-1][0], add_months(m, 1))
        else:
            runs.append((m, add_months(m, 1)))
    return runs


def in_months(column: str | Column, months: Sequence | None) -> Column:
    """True where the date falls on any day of the given months.

    ``None`` selects every month (no filter); an empty selection matches
    nothing.  Null dates never match.
    """
    col = F.col(column) if isinstance(column, str) else column
    if months is None:
        return col.isNotNull()
    runs = month_runs(months)
    if not runs:
        return F.lit(False)
    predicate = None
    for first, after in runs:
        part = (col >= F.lit(first)) & (col < F.lit(after))
        predicate = part if predicate is None else (predicate | part)
    return predicate


def month_start(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.trunc(col, "month")


def resolve_months(start=None, end=None, months: Sequence | None = None) -> list[dt.date] | None:
    """Months selected by an explicit list, or a start..end span; None means all."""
    if months is not None:
        return sorted({parse_month(m) for m in months})
    if start is None and end is None:
        return None
    if start is None or end is None:
        raise ValueError("a month span needs both start and end")
    return month_span(start, end)


def select_months(mode: str, *, year: int | None = None, month: int | None = None,
                  months: Sequence | None = None, as_of: dt.date | None = None) -> list[dt.date]:
    """Months of a named period selection: month, months, ytd or last_month."""
    if mode == "month":
        return [dt.date(int(year), int(month), 1)]
    if mode == "months":
        return sorted({parse_month(m) for m in months or ()})
    if mode == "ytd":
        return year_to_date(int(year), int(month))
    if mode == "last_month":
        if as_of is None:
            raise ValueError("last_month needs an explicit as_of date")
        return previous_month(as_of)
    raise ValueError(f"unknown period mode {mode!r}")
