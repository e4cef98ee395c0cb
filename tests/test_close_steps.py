"""Steps around the close: strict rule totals, both reconciliation sources, recorded reasons, refreshed statements."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.operators.ledgers import RateCheckError
from ledgerline.operators.recon import EmptyFeedError
from ledgerline.operators.statements import saved_ledger_rows
from ledgerline.plans import allocation, recon, statements
from ledgerline.sources.tables import Warehouse


def test_a_strict_allocation_lists_every_failing_rule_set(spark, sf001):
    with pytest.raises(RateCheckError) as failure:
        allocation.expense_allocation(spark, sf001, strict=True)
    want = allocation.rate_check(spark, sf001).where(F.col("class") == C.CLASS_EXPENSE).count()
    assert spark.read.parquet(failure.value.path).count() == failure.value.count == want > 0


def test_reconciliation_takes_both_sources_and_recorded_reasons(spark, sf001):
    feed = Warehouse(spark, sf001).ic_entries
    plain = recon.intercompany_recon(spark, sf001, "2025-03")
    notes = plain.withColumn("diff_reason", F.lit("timing"))
    assert plain.count() > 0
    noted = recon.intercompany_recon(spark, sf001, "2025-03", notes=notes)
    assert {r.diff_reason for r in noted.collect()} == {"timing"}
    # Every entry submitted a second time doubles the trade differences, so no reason fits any more.
    doubled = recon.intercompany_recon(spark, sf001, "2025-03", submissions=feed, notes=notes)
    key = ("company", "counterparty", "date")
    once = {tuple(r[k] for k in key): r.difference for r in plain.where("result = 'trade'").collect()}
    twice = {tuple(r[k] for k in key): r for r in doubled.where("result = 'trade'").collect()}
    assert once and all(twice[k].difference == 2 * v and twice[k].diff_reason is None for k, v in once.items())


def test_a_month_without_entries_stops_the_reconciliation(spark, sf001):
    with pytest.raises(EmptyFeedError, match="2031-01-01"):
        recon.intercompany_recon(spark, sf001, ["2025-03", "2031-01"])


def test_refreshed_statements_are_the_computed_ones(spark, sf001):
    refreshed = statements.profit_refresh(spark, sf001, "2025-03", "2025-03")
    line = refreshed.where("statement = 'business_line'").drop("statement")
    want = statements.business_line_profit(spark, sf001, "2025-03", "2025-03").select(line.columns)
    assert Counter(map(tuple, line.collect())) == Counter(map(tuple, want.collect()))


def test_deferred_items_move_to_head_office_as_the_allocated_unit(spark):
    deferred = C.DEFERRED_ITEMS_UNIT
    rows = spark.createDataFrame([(deferred, "unit a", 5), ("unit b", deferred, 7)], "unique_lvl string, source_lvl string, mo_amt int")
    saved = saved_ledger_rows(rows.withColumn("date", F.lit("2025-03-01").cast("date")), "other")
    assert {(r.unique_lvl, r.sec_dist_lvl) for r in saved.collect()} == {("unit a", C.HEAD_OFFICE_UNIT), (deferred, "unit b")}
