"""Ledger shaping, journals, eliminations and profit-statement jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline import config as C
from ledgerline.functions.periods import in_months, resolve_months, select_months
from ledgerline.operators import eliminations as E
from ledgerline.operators import journals as J
from ledgerline.operators import ledgers as L
from ledgerline.operators import statements as S
from ledgerline.operators import transforms as T
from ledgerline.operators.allocation import attributable, office_to_category
from ledgerline.plans.publish import publish_statements, published_months
from ledgerline.session import scratch_path
from ledgerline.sources.sinks import switch_table
from ledgerline.sources.tables import Warehouse


def period_filter(spark: SparkSession, root: str, mode: str | None = None, *, year: int | None = None,
                  month: int | None = None, months=None, as_of: dt.date | None = None) -> DataFrame:
    """Revenue rows of a month, a set of months, year to date, or the month before ``as_of``.

    Without a mode every dated row is kept.
    """
    revenue = Warehouse(spark, root).revenue_docs
    selected = None if mode is None else select_months(mode, year=year, month=month, months=months, as_of=as_of)
    return revenue.where(in_months("acct_period", selected))


def attributable_facts(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Expense rows of a month range whose unit is present and not marked unattributed."""
    expense = Warehouse(spark, root).expense_docs
    return attributable(expense.where(in_months("acct_period", resolve_months(start_month, end_month))))


def account_scope(spark: SparkSession, root: str, reader: str = "allocation") -> DataFrame:
    """Other-P&L rows without the accounts the given reader excludes."""
    return T.account_scope(Warehouse(spark, root).pnl_docs, reader)


def nonzero_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Other-P&L postings with a non-null, non-zero amount."""
    return T.nonzero_amounts(Warehouse(spark, root).pnl_docs, "mo_amt")


def ledger_shape(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Allocated expense in the business-line P&L ledger's columns."""
    w = Warehouse(spark, root)
    months = resolve_months(start_month, end_month)
    return T.ledger_shape(L.allocate_expense(w.expense_docs, w.alloc_rules, w.org_units, w.line_rates, months))


RECON_RENAMES = {"co_abbr": "company", "cp_abbr": "counterparty", "amt": "amount_text"}
RECON_REQUIRED = [("company", StringType()), ("counterparty", StringType()), ("major_cat", StringType()),
                  ("prim_subj", StringType()), ("amount_text", StringType()), ("date", StringType()),
                  ("diff_reason", StringType())]


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Intercompany entries renamed to the result layout, with the reason column added."""
    return T.conform_columns(Warehouse(spark, root).ic_entries, RECON_RENAMES, RECON_REQUIRED)


def recode_values(spark: SparkSession, root: str) -> DataFrame:
    """Other-P&L rows with the deferred-items unit booked to head office and the unit's attribution."""
    w = Warehouse(spark, root)
    org = w.org_units.select(F.col("unique_lvl").alias("_unit"), "category")
    rows = w.pnl_docs.join(org, F.col("unique_lvl") == F.col("_unit"), "left")
    return rows.select(
        "source_no", T.recode_deferred_unit(F.col("unique_lvl")).alias("unique_lvl"), "prim_subj", "date",
        "mo_amt", office_to_category(F.col("category")).alias("attribution"))


def _other_ledger(spark, root, start_month, end_month):
    w = Warehouse(spark, root)
    months = resolve_months(start_month, end_month)
    return w, L.other_pnl_ledger(w.pnl_docs, w.alloc_rules, w.org_units, months, keep_flags=True)


def shared_pnl_journal(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Journals moving pool other-P&L to business lines at the shared rate, with reversals."""
    w, ledger = _other_ledger(spark, root, start_month, end_month)
    return J.shared_pnl_journal(ledger, w.line_rates)


def accrual_shared_journal(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Journals moving pool postings of shared-rate accrual documents, with reversals."""
    w, ledger = _other_ledger(spark, root, start_month, end_month)
    return J.accrual_shared_journal(ledger, w.line_rates)


def accrual_special_journal(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Journals moving pool postings of own-rate accrual documents at their own rates."""
    w, ledger = _other_ledger(spark, root, start_month, end_month)
    return J.accrual_special_journal(ledger, w.alloc_rules)


def eliminations_in_year(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Monthly eliminations within each year, tagged for the business-line ledger."""
    return E.eliminations_in_year(Warehouse(spark, root).elim_balances, resolve_months(start_month, end_month))


def eliminations_history(spark: SparkSession, root: str, start_month=None, end_month=None,
                         table: str = "monthly_eliminations", target: str | None = None) -> DataFrame:
    """Replace the table of monthly eliminations with those of all history; its rows of the selected months are returned.

    ``target`` is the folder that holds the table's versions (a new scratch folder when omitted).
    """
    switch_table(E.eliminations_history(Warehouse(spark, root).elim_balances), table, target or scratch_path(spark, table))
    return spark.table(table).where(in_months("date", resolve_months(start_month, end_month)))


def company_ledger(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Unallocated revenue, cost, expense, other P&L and eliminations as one long ledger."""
    w = Warehouse(spark, root)
    return S.company_ledger(w.revenue_docs, w.expense_docs, w.pnl_docs, w.elim_balances,
                            resolve_months(start_month, end_month))


def company_profit(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Company statement: account totals and profit indicators per entity, unit and month."""
    return S.company_profit(company_ledger(spark, root, start_month, end_month))


def business_line_ledger(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Pre-spread revenue, post-spread expense, other P&L and in-year eliminations as one ledger."""
    return _line_ledger(Warehouse(spark, root), resolve_months(start_month, end_month))


def _line_ledger(w: Warehouse, months) -> DataFrame:
    return S.business_line_ledger(
        L.revenue_lines(w.revenue_docs, w.alloc_rules, w.org_units, months),
        L.allocate_expense(w.expense_docs, w.alloc_rules, w.org_units, w.line_rates, months),
        L.other_pnl_ledger(w.pnl_docs, w.alloc_rules, w.org_units, months),
        E.eliminations_in_year(w.elim_balances, months, with_row_ids=False))


def posted_line_ledger(w: Warehouse, months) -> DataFrame:
    """The business-line ledger with the journals for its pool rows, in the stored layout."""
    # Statement and journals both read the ledger: save it once.
    path = scratch_path(w.spark, "line-ledger")
    _line_ledger(w, months).write.parquet(path)
    ledger = w.spark.read.parquet(path)
    return ledger.unionByName(S.saved_ledger_rows(J.ledger_journals(ledger, w.alloc_rules, w.line_rates), "journal"))


def business_line_profit(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Business-line statement: account totals and profit indicators per line, entity, unit and month."""
    return S.line_statement(posted_line_ledger(Warehouse(spark, root), resolve_months(start_month, end_month)))


def profit_refresh(spark: SparkSession, root: str, start_month=None, end_month=None,
                   target: str | None = None) -> DataFrame:
    """Rebuild both statements for a month range and replace those months in both tables under ``target``.

    Without ``target`` the tables go to a new folder under the session's checkpoint root.  Returns the
    published rows of both tables as one frame tagged by ``statement``.
    """
    months = resolve_months(start_month, end_month)
    target = (target or scratch_path(spark, "statements")).rstrip("/")
    company = company_profit(spark, root, start_month, end_month)
    line = business_line_profit(spark, root, start_month, end_month)
    publish_statements(company, line, target, months)
    company = published_months(company, f"{target}/company_profit", "period", months)
    line = published_months(line, f"{target}/business_line_profit", "period", months)
    return (company.withColumn("bus_line", F.lit(None).cast("string")).withColumn("statement", F.lit("company"))
            .unionByName(line.withColumn("statement", F.lit("business_line"))))
