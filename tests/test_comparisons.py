"""Comparison jobs on made-up rows and their effects on published tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import comparisons as K
from ledgerline.plans import close, comparisons
from ledgerline.sources.tables import Warehouse


def files(folder: str) -> dict[str, set[str]]:
    return {name: set(os.listdir(os.path.join(folder, name))) for name in os.listdir(folder) if name.startswith("month=")}


def test_a_restated_close_leaves_other_months_alone(spark, sf001, scratch):
    target = os.path.join(scratch, "close")
    close.monthly_close(spark, sf001, "2024-06", "2024-07", target=target)
    tables = ("bus_revenue", "bus_expense", "business_line_profit", "company_profit")
    before = {table: files(os.path.join(target, table)) for table in tables}
    as_of = Warehouse(spark, sf001).expense_docs.where("acct_period < '2024-08-01'").agg(F.max("last_modified")).first()[0]
    as_of = max(as_of, Warehouse(spark, sf001).revenue_docs.where("acct_period < '2024-08-01'").agg(F.max("last_modified")).first()[0])
    report = comparisons.restated_close(spark, sf001, as_of, target)
    assert report.count() > 0 and report.where("month < '2024-08-01'").count() == 0
    for table in tables:
        after = files(os.path.join(target, table))
        assert len(after) > len(before[table]) and {m: after[m] for m in before[table]} == before[table]


def test_nothing_changed_since_a_late_date(spark, sf001):
    assert comparisons.restated_close(spark, sf001, dt.datetime(2100, 1, 1)).count() == 0


def test_runs_of_open_differences(spark):
    """Company names are made up.  A gap ends a run, December and January are neighbours, 1900 is no month."""
    rows = [("A ", "B", "x", "2024-11-01", 5), ("A ", "B", "x", "2024-12-01", -9), ("A ", "B", "x", "2025-01-01", 2), ("A ", "B", "x", "2025-03-01", 1),
            (None, "B", "x", "2025-03-01", 4), ("A ", "B", "x", "1900-01-01", 99), ("A ", "B", "y", "2025-02-01", 3)]
    balances = spark.createDataFrame([(a, b, c, dt.date.fromisoformat(d), Decimal(v)) for a, b, c, d, v in rows],
                                     "company string, counterparty string, alias string, date date, difference decimal(24,2)")
    maps = spark.createDataFrame([("公司", " A", "group 2"), ("公司", "A", "group 1"), ("客户", "B", "no company")], "dimension string, code string, target string")
    found = {(r.company, r.alias, r.first_month.isoformat()): r for r in K.open_differences(balances, maps).collect()}
    assert set(found) == {("A ", "x", "2024-11-01"), ("A ", "x", "2025-03-01"), (None, "x", "2025-03-01"), ("A ", "y", "2025-02-01")}
    first = found["A ", "x", "2024-11-01"]
    assert (first.months_open, first.first_difference, first.last_difference, first.largest_difference) == (3, 5, 2, 9)
    assert not first.still_open and found["A ", "x", "2025-03-01"].still_open and not found["A ", "y", "2025-02-01"].still_open
    assert (first.company_group, first.counterparty_group) == ("group 1", None)


def test_a_stopped_close_resumes_after_its_finished_steps(spark, sf001, scratch, monkeypatch):
    whole = close.monthly_close(spark, sf001, "2025-01", "2025-06", target=os.path.join(scratch, "whole"))
    target, real = os.path.join(scratch, "stopped"), close.S.line_statement

    def stop(rows):
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(close.S, "line_statement", stop)
    try:
        close.monthly_close(spark, sf001, "2025-01", "2025-06", target=target, run="first half")
    except RuntimeError:
        pass
    ledger = files(os.path.join(target, "bus_profit_bd"))
    monkeypatch.setattr(close.S, "line_statement", real)
    resumed = close.monthly_close(spark, sf001, "2025-01", "2025-06", target=target, run="first half")
    assert files(os.path.join(target, "bus_profit_bd")) == ledger
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))
    for table in ("bus_inventory", "bus_in_transit"):
        assert spark.read.parquet(os.path.join(target, table)).count() > 0
