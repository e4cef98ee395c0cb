"""Allocation jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.periods import resolve_months
from ledgerline.operators import allocation as A
from ledgerline.operators import ledgers as L
from ledgerline.sources.tables import Warehouse


def revenue_allocation(spark: SparkSession, root: str, start_month=None, end_month=None,
                       strict: bool = False) -> DataFrame:
    """Revenue and cost-of-sales rows per business line for a month range (default: all months).

    A ``strict`` run fails before it allocates anything if any split rules of this class do not total 1.
    """
    w = Warehouse(spark, root)
    months = resolve_months(start_month, end_month)
    if strict:
        L.enforce_rate_check(w.alloc_rules, [C.CLASS_REVENUE])
    return L.allocate_revenue(w.revenue_docs, w.alloc_rules, w.org_units, w.line_rates, months)


def expense_allocation(spark: SparkSession, root: str, start_month=None, end_month=None,
                       strict: bool = False) -> DataFrame:
    """Expense per business line: rules, residual to the pool, unit defaults, then the shared-rate spread.

    A ``strict`` run fails before it allocates anything if any split rules of this class do not total 1.
    """
    w = Warehouse(spark, root)
    months = resolve_months(start_month, end_month)
    if strict:
        L.enforce_rate_check(w.alloc_rules, [C.CLASS_EXPENSE])
    return L.allocate_expense(w.expense_docs, w.alloc_rules, w.org_units, w.line_rates, months)


def other_pnl_allocation(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Other P&L per business line by class-other rules and unit defaults."""
    w = Warehouse(spark, root)
    months = resolve_months(start_month, end_month)
    return L.other_pnl_ledger(w.pnl_docs, w.alloc_rules, w.org_units, months)


def receivable_allocation(spark: SparkSession, root: str, start_month=None, end_month=None,
                          strict: bool = False) -> DataFrame:
    """Receivable balances, overdue buckets and ageing per business line.

    A ``strict`` run fails before it allocates anything if any split rules of this class do not total 1.
    """
    w = Warehouse(spark, root)
    months = resolve_months(start_month, end_month)
    if strict:
        L.enforce_rate_check(w.alloc_rules, [C.CLASS_RECEIVABLE])
    return L.allocate_receivables(w.receivable_docs, w.alloc_rules, w.org_units, months)


def _stock(spark: SparkSession, root: str, stock_class: str, strict: bool) -> tuple[DataFrame, DataFrame]:
    """Stock balances, whose rules of one class are checked first in a strict run, and the units."""
    w = Warehouse(spark, root)
    if strict:
        L.enforce_rate_check(L.stock_rules(w.stock_docs), [stock_class])
    return w.stock_docs, w.org_units


def inventory_allocation(spark: SparkSession, root: str, start_month=None, end_month=None,
                         strict: bool = False) -> DataFrame:
    """Inventory quantities and amounts, with their ageing, per business line.

    A ``strict`` run fails before it allocates anything if any split rules of this class do not total 1.
    """
    return L.allocate_inventory(*_stock(spark, root, C.CLASS_INVENTORY, strict), resolve_months(start_month, end_month))


def in_transit_allocation(spark: SparkSession, root: str, start_month=None, end_month=None,
                          strict: bool = False) -> DataFrame:
    """Ordered, paid and received stock in transit per business line.

    A ``strict`` run fails before it allocates anything if any split rules of this class do not total 1.
    """
    return L.allocate_in_transit(*_stock(spark, root, C.CLASS_IN_TRANSIT, strict), resolve_months(start_month, end_month))


def rule_split(spark: SparkSession, root: str) -> DataFrame:
    """Every revenue row of a document with revenue rules, once per rule, scaled by its rate."""
    w = Warehouse(spark, root)
    facts = w.revenue_docs.select("source_no", "acct_period", "unique_lvl", C.REVENUE_AMOUNT, "cost_amt")
    out = A.rule_split(facts, w.alloc_rules, [C.CLASS_REVENUE], (C.REVENUE_AMOUNT, "cost_amt"))
    return out.select("source_no", "acct_period", "unique_lvl", "source_lvl", "bus_line", "category",
                      "rate", C.REVENUE_AMOUNT, "cost_amt")


def default_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Expense rows of documents without expense rules, at their own unit's line and rate 1."""
    w = Warehouse(spark, root)
    facts = w.expense_docs.select("source_no", "unique_lvl", "acct_period", "prim_subj", "exp_amt")
    out = A.default_attribution(facts, w.alloc_rules, w.org_units, [C.CLASS_EXPENSE],
                                pool_category=C.CAT_SHARED)
    return out.select("source_no", "unique_lvl", "source_lvl", "acct_period", "prim_subj", "exp_amt",
                      "bus_line", "category", "rate")


def residual_split(spark: SparkSession, root: str) -> DataFrame:
    """Pool rows for the unallocated remainder of partly ruled expense documents."""
    w = Warehouse(spark, root)
    facts = w.expense_docs.select("source_no", "unique_lvl", "acct_period", "prim_subj", "exp_amt")
    out = A.residual_split(facts, w.alloc_rules, [C.CLASS_EXPENSE], ("exp_amt",))
    return out.select("source_no", "unique_lvl", "source_lvl", "acct_period", "prim_subj", "bus_line",
                      "category", "rate", "exp_amt")


def pool_spread(spark: SparkSession, root: str) -> DataFrame:
    """Expense of pool-line units spread over business lines at the shared rate of its date."""
    w = Warehouse(spark, root)
    org = w.org_units
    pool_units = org.where(F.col("bus_line") == C.POOL_LINE).select("unique_lvl")
    facts = w.expense_docs.select("source_no", "unique_lvl", "acct_period", "prim_subj", "exp_amt") \
        .join(pool_units, "unique_lvl", "left_semi")
    pool = facts.select("source_no", "unique_lvl", "acct_period", "prim_subj",
                        F.lit(C.POOL_LINE).alias("bus_line"), F.lit(C.CAT_SHARED).alias("category"),
                        F.lit(1).cast(C.RATIO).alias("rate"), "exp_amt")
    out = A.spread_pool(pool, w.line_rates, date_col="acct_period", amounts=("exp_amt",))
    return out.select("source_no", "unique_lvl", "acct_period", "prim_subj", "bus_line", "category",
                      "rate", "exp_amt")


def revenue_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Each revenue row as one revenue row and one cost-of-sales row per non-null cost."""
    w = Warehouse(spark, root)
    out = A.unpivot_revenue(w.revenue_docs)
    return out.select("source_no", "unique_lvl", "acct_period", "prim_subj", "cost_kind", "mo_amt", "tax_amt")


def dated_reclass(spark: SparkSession, root: str) -> DataFrame:
    """Revenue rows with their unit's line, renamed from each line's effective date on."""
    w = Warehouse(spark, root)
    org = w.org_units.select("unique_lvl", "bus_line")
    rows = w.revenue_docs.select("source_no", "unique_lvl", "acct_period", C.REVENUE_AMOUNT) \
        .join(org, "unique_lvl", "left")
    out = A.rename_lines(rows, "acct_period")
    return out.select("source_no", "unique_lvl", "acct_period", "bus_line", C.REVENUE_AMOUNT)


def rate_check(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose split rules of one class do not total exactly 1."""
    w = Warehouse(spark, root)
    return L.rate_check(w.alloc_rules)
