"""The monthly close and the staging layout: conservation, zero-sum journals, reruns, round trips."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import close
from ledgerline.sources.tables import Warehouse


def test_close_journals_net_to_zero_and_rerun_is_stable(spark, sf001, scratch):
    target = os.path.join(scratch, "close")
    first = close.monthly_close(spark, sf001, "2024-05", "2024-07", target=target)
    statement = Counter(tuple(r) for r in first.collect())
    assert statement
    ledger = spark.read.parquet(os.path.join(target, "bus_profit_bd"))
    journals = ledger.where(F.col("ledger") == "journal")
    per_key = journals.groupBy("source_no", "date", "prim_subj", "sec_dist_lvl").agg(F.sum("mo_amt").alias("s"))
    assert per_key.where(F.col("s") != 0).count() == 0
    # June 2024 has no shared rates: the close copied the latest set into it.
    rates = spark.read.parquet(os.path.join(target, "shared_rates"))
    assert rates.where(F.col("date") == "2024-06-01").count() > 0
    again = close.monthly_close(spark, sf001, "2024-05", "2024-07", target=target)
    assert Counter(tuple(r) for r in again.collect()) == statement


def test_expense_is_conserved_by_allocation(spark, sf001, scratch):
    target = os.path.join(scratch, "close")
    close.monthly_close(spark, sf001, "2025-03", "2025-03", target=target)
    allocated = spark.read.parquet(os.path.join(target, "bus_expense"))
    w = Warehouse(spark, sf001)
    facts = w.expense_docs.where("acct_period >= '2025-03-01' AND acct_period < '2025-04-01'")
    # Documents whose expense rules total exactly 1 keep their amount, within rounding per row.
    complete = (w.alloc_rules.where(F.col("class") == "费用").groupBy("source_no")
                .agg(F.sum("rate").alias("t")).where(F.col("t") == 1).select("source_no"))
    got = allocated.join(complete, "source_no").agg(F.sum("exp_amt")).first()[0] or Decimal(0)
    want = (facts.where(F.col("unique_lvl").isNotNull() & ~F.col("unique_lvl").contains("无归属"))
            .join(complete, "source_no").agg(F.sum("exp_amt")).first()[0] or Decimal(0))
    rows = allocated.join(complete, "source_no").count()
    assert abs(got - want) <= Decimal("0.000001") * max(rows, 1)


def test_eav_round_trip(spark, odd):
    staged = close.eav_staging(spark, odd)
    expense = staged.where(F.col("ledger") == "expense")
    w = Warehouse(spark, odd)
    source = w.expense_docs
    assert expense.count() == source.count() * 5
    amounts = expense.where(F.col("attribute") == "exp_amt")
    back = Counter((r.source_no, r.value) for r in amounts.collect())
    want = Counter((r.source_no, None if r.exp_amt is None else str(r.exp_amt)) for r in source.collect())
    assert back == want


def test_profit_refresh_replaces_only_its_months_in_both_tables(spark, sf001, scratch):
    from ledgerline.plans import statements

    target = os.path.join(scratch, "statements")
    statements.profit_refresh(spark, sf001, "2025-01", "2025-02", target=target)
    statements.profit_refresh(spark, sf001, "2025-03", "2025-03", target=target)
    for table in ("company_profit", "business_line_profit"):
        stored = spark.read.parquet(os.path.join(target, table))
        months = {r.month.isoformat() for r in stored.select("month").distinct().collect()}
        assert months == {"2025-01-01", "2025-02-01", "2025-03-01"}

    # A rerun of February leaves the table as a run over the three months alone would.
    statements.profit_refresh(spark, sf001, "2025-02", "2025-02", target=target)
    fresh = statements.business_line_profit(spark, sf001, "2025-01", "2025-03")
    stored = spark.read.parquet(os.path.join(target, "business_line_profit")).drop("month")
    assert Counter(tuple(r) for r in stored.select(*fresh.columns).collect()) == Counter(
        tuple(r) for r in fresh.collect())
    company = spark.read.parquet(os.path.join(target, "company_profit"))
    assert company.where(F.col("kind") == "indicator").count() > 0


def test_closed_months_are_written_without_sorting_them(spark, sf001, scratch, monkeypatch):
    spark.sql(f"create table made_up_months (id long, month date) using parquet partitioned by (month) location '{scratch}/made-up'")
    explain = "explain insert into made_up_months select id, date'2025-01-01' + cast(id as int) from range(5)"
    plans, publish = [], close.publish_months

    def record(*args):
        plans.append(spark.sql(explain).first()[0])
        return publish(*args)

    monkeypatch.setattr(close, "publish_months", record)
    try:
        close.monthly_close(spark, sf001, "2025-02", "2025-03", target=os.path.join(scratch, "close"))
        assert len(plans) == 8 and not any("Sort" in plan for plan in plans)
        assert "Sort" in spark.sql(explain).first()[0]
    finally:
        spark.sql("drop table made_up_months")
