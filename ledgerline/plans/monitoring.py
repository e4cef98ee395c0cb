"""Monitoring jobs over the ledgers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline import config as C
from ledgerline.operators import ledgers as L
from ledgerline.operators import monitoring as M
from ledgerline.sources.tables import Warehouse


def late_postings(spark: SparkSession, root: str, close_lag_days: int = 10) -> DataFrame:
    """Rows and amounts per ledger and month that arrived after the month's close window."""
    w = Warehouse(spark, root)
    return M.late_postings({"revenue": w.revenue_docs, "expense": w.expense_docs}, close_lag_days)


def restated_months(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Months to rerun because rows changed after ``as_of`` (every row when None)."""
    w = Warehouse(spark, root)
    return M.restated_months({"revenue": w.revenue_docs, "expense": w.expense_docs}, as_of)


def duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Expense rows posted more than once, identical in every column."""
    return M.duplicate_postings(Warehouse(spark, root).expense_docs)


def unattributed_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and expense per month that allocation cannot reach, by reason."""
    w = Warehouse(spark, root)
    return M.unattributed_exposure(w.revenue_docs, w.expense_docs, w.org_units)


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger and month: documents, ruled documents, and those whose rule rates miss 1."""
    w = Warehouse(spark, root)
    return M.rule_coverage({
        "revenue": (w.revenue_docs, "acct_period", [C.CLASS_REVENUE]),
        "expense": (w.expense_docs, "acct_period", [C.CLASS_EXPENSE]),
        "other": (w.pnl_docs, "date", [C.CLASS_OTHER, *C.ACCRUAL_CLASSES]),
    }, w.alloc_rules)


def receivable_ageing_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Allocated receivable balance, overdue and over-a-year ageing per month and line."""
    w = Warehouse(spark, root)
    return M.receivable_ageing_by_line(L.allocate_receivables(w.receivable_docs, w.alloc_rules, w.org_units))


def expense_by_nature_line(spark: SparkSession, root: str) -> DataFrame:
    """Allocated expense per month, business line and expense nature."""
    w = Warehouse(spark, root)
    allocated = L.allocate_expense(w.expense_docs, w.alloc_rules, w.org_units, w.line_rates)
    return M.expense_by_nature_line(allocated, w.expense_items)


def approx_document_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct expense documents per unit and month."""
    return M.approx_document_counts(Warehouse(spark, root).expense_docs)


def approx_expense_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of expense line amounts per business line."""
    w = Warehouse(spark, root)
    return M.approx_expense_quantiles(w.expense_docs, w.org_units)
