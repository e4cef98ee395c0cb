"""Journals for the pool rows of the business-line ledger, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from ledgerline import config as C
from ledgerline.operators import journals as J

MONTH = dt.date(2025, 3, 1)
LEDGER = "date date, year int, source_no string, unique_lvl string, sec_dist_lvl string, bus_line string, prim_subj string, mo_amt decimal(24,6)"


@pytest.fixture
def tables(spark, scratch):
    """Documents without accrual rules, with either kind and with both; null keys, another line and a repeated row."""
    rows = [(MONTH, 2025, doc, "posted", "allocated", C.POOL_LINE, "account", Decimal(100)) for doc in ("plain", "shared", "special", "both", "both")]
    rows += [(MONTH, 2025, None, "posted", "allocated", C.POOL_LINE, "account", Decimal(7)),
             (MONTH, 2025, "plain", None, "allocated", C.POOL_LINE, "account", Decimal(7)),
             (MONTH, 2025, "plain", "posted", "allocated", "line a", "account", Decimal(7)),
             (None, 2025, "plain", "posted", "allocated", C.POOL_LINE, "account", Decimal(7))]
    accruals = [("shared", C.CLASS_ACCRUAL_SHARED), ("both", C.CLASS_ACCRUAL_SHARED), ("special", C.CLASS_ACCRUAL_SPECIAL),
                ("both", C.CLASS_ACCRUAL_SPECIAL), ("plain", C.CLASS_EXPENSE), (None, C.CLASS_ACCRUAL_SHARED)]
    data = {
        "ledger": spark.createDataFrame(rows, LEDGER),
        "rules": spark.createDataFrame([(doc, kind, "line b", Decimal("0.25")) for doc, kind in accruals],
                                       "source_no string, class string, bus_line string, rate decimal(13,10)"),
        "rates": spark.createDataFrame([("line a", MONTH, Decimal("0.5"))], "bus_line string, date date, rate decimal(13,10)")}
    for name, df in data.items():
        df.write.parquet(os.path.join(scratch, name))
    return {name: spark.read.parquet(os.path.join(scratch, name)) for name in data}


def test_each_kind_of_journal_takes_its_documents(tables):
    posted = J.ledger_journals(tables["ledger"], tables["rules"], tables["rates"]).where(f"bus_line != '{C.POOL_LINE}'")
    assert Counter((r.source_no, r.fin_ind, r.bus_line, int(r.mo_amt)) for r in posted.collect()) == Counter([
        ("plain", C.SHARED_ALLOCATION, "line a", 50), ("shared", C.ACCRUAL_ALLOCATION, "line a", 50),
        ("special", C.ACCRUAL_ALLOCATION, "line b", 25), ("both", C.ACCRUAL_ALLOCATION, "line a", 100),
        ("both", C.ACCRUAL_ALLOCATION, "line b", 50)])


def scans(df, table: str) -> int:
    """How often the plan of line totals over ``df`` reads a table, without what it reuses."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df.groupBy("bus_line", "prim_subj").agg({"mo_amt": "sum"})._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return sum("FileScan" in line and f"/{table}]" in line for line in plan.splitlines())


def test_all_kinds_of_journals_share_one_reading_of_the_ledger(tables):
    assert scans(J.ledger_journals(tables["ledger"], tables["rules"], tables["rates"]), "ledger") == 1


def test_all_kinds_of_journals_share_one_reading_of_the_accrual_marks(tables):
    # The second reading takes the lines and rates of documents with their own rates.
    assert scans(J.ledger_journals(tables["ledger"], tables["rules"], tables["rates"]), "rules") == 2
