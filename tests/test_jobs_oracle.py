"""Jobs against independent SQL over the same tables, on the small and the odd folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import allocation, comparisons, control, loads, monitoring, rates, recon, statements, streams
from ledgerline.plans.reference_sql import reference_sql
from tests.oracle import assert_matches, duck

CASES = [
    (allocation, "revenue_allocation"),
    (allocation, "expense_allocation"),
    (allocation, "other_pnl_allocation"),
    (allocation, "receivable_allocation"),
    (allocation, "rule_split"),
    (allocation, "default_attribution"),
    (allocation, "residual_split"),
    (allocation, "pool_spread"),
    (allocation, "revenue_unpivot"),
    (allocation, "dated_reclass"),
    (allocation, "rate_check"),
    (statements, "period_filter"),
    (statements, "attributable_facts"),
    (statements, "account_scope"),
    (statements, "nonzero_amounts"),
    (statements, "ledger_shape"),
    (statements, "conform_columns"),
    (statements, "recode_values"),
    (statements, "shared_pnl_journal"),
    (statements, "accrual_shared_journal"),
    (statements, "accrual_special_journal"),
    (statements, "eliminations_in_year"),
    (statements, "eliminations_history"),
    (statements, "company_ledger"),
    (statements, "company_profit"),
    (rates, "payroll_headcount"),
    (rates, "labour_cost_share"),
    (rates, "headcount_allocation"),
    (rates, "financial_drivers"),
    (rates, "composite_rate"),
    (rates, "rate_breakdown"),
    (rates, "rate_carry_forward"),
    (recon, "recon_staging"),
    (recon, "recon_feed"),
    (recon, "recon_balances"),
    (recon, "recon_trade"),
    (recon, "recon_cashflow"),
    (recon, "ranked_differences"),
    (recon, "recon_publish"),
    (recon, "recon_config"),
    (comparisons, "plan_revision"),
    (comparisons, "plan_variance"),
    (comparisons, "profit_bridge"),
    (comparisons, "restated_close"),
    (comparisons, "open_differences"),
    (control, "profit_trend"),
    (control, "working_capital"),
    (control, "allocation_leaks"),
    (control, "expense_control"),
    (monitoring, "late_postings"),
    (monitoring, "restated_months"),
    (monitoring, "duplicate_postings"),
    (monitoring, "unattributed_exposure"),
    (monitoring, "rule_coverage"),
    (monitoring, "receivable_ageing_by_line"),
    (monitoring, "expense_by_nature_line"),
    (loads, "fact_month_load"),
    (loads, "full_refresh"),
    (streams, "streaming_expense_totals"),
    (streams, "streaming_recon_intake"),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_business_line_statement_matches_sql(spark, request, folder):
    """Per month and line, as the statement's finer keys come from the ledgers compared above."""
    root = request.getfixturevalue(folder)
    statement = statements.business_line_profit(spark, root)
    totals = statement.groupBy(F.col("period").alias("month"), "bus_line", "kind", F.col("prim_subj").alias("item")).agg(F.sum("amt").alias("amt"))
    assert assert_matches(totals, duck(root), reference_sql("line_totals")) > 0
