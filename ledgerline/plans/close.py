"""The monthly close and the staging of rows for manual allocation entry."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.periods import in_months, month_start, resolve_months
from ledgerline.operators import eliminations as E
from ledgerline.operators import journals as J
from ledgerline.operators import ledgers as L
from ledgerline.operators import statements as S
from ledgerline.operators.allocation import spread_pool
from ledgerline.plans.publish import RecordedSteps, publish_months
from ledgerline.plans.rates import carry_forward_rates, read_rate_table, sync_budget_rates, write_rate_table
from ledgerline.session import scratch_path
from ledgerline.sources.sinks import open_partitions, path_exists
from ledgerline.sources.tables import Warehouse


def _close_months(w: Warehouse, months):
    if months is not None:
        return months
    periods = (w.revenue_docs.select(month_start("acct_period").alias("m"))
               .union(w.expense_docs.select(month_start("acct_period").alias("m")))
               .union(w.pnl_docs.select(month_start("date").alias("m"))))
    return sorted(r[0] for r in periods.distinct().collect() if r[0] is not None)


def monthly_close(spark: SparkSession, root: str, start_month=None, end_month=None, target: str | None = None,
                  budget: DataFrame | None = None, months: Sequence | None = None, run: str | None = None) -> DataFrame:
    """Close months: sync rates, allocate six ledgers, post journals, refresh both statements.

    Tables written under ``target`` (a new scratch folder when omitted), each
    replaced for the closed months only: ``shared_rates``, ``rule_checks``,
    ``bus_revenue``, ``bus_expense``, ``bus_receivable``, ``bus_inventory``,
    ``bus_in_transit``, ``bus_profit_bd`` (the business-line ledger with its
    journals), ``company_profit`` and ``business_line_profit``.  The months are
    a range or a list.  All months run in one plan, and independent steps run
    as concurrent jobs.

    Finished steps are recorded under the name of the ``run``.  A close that was
    stopped goes on from there when it is started again with the same name,
    months and target.  Returns the published business-line statement of the
    closed months.
    """
    w = Warehouse(spark, root)
    out = (target or scratch_path(spark, "monthly-close")).rstrip("/")
    months = _close_months(w, resolve_months(start_month, end_month, months))
    covered = zlib.crc32(",".join(map(str, months)).encode())
    steps = RecordedSteps(spark, f"{out}/_runs/{run or uuid.uuid4().hex[:12]}-{covered:08x}")

    rates_path = f"{out}/shared_rates"

    def rates_step() -> None:
        if not path_exists(spark, rates_path):
            write_rate_table(w.line_rates, rates_path)
        if budget is not None:
            sync_budget_rates(budget, rates_path, min(months), max(months))
        carry_forward_rates(rates_path, spark, months)

    steps.once("rates_synced", rates_step)
    rates = read_rate_table(spark, rates_path)

    def rule_checks() -> None:
        checked = L.rate_check(w.alloc_rules.unionByName(L.stock_rules(w.stock_docs)))
        checked.write.mode("overwrite").parquet(f"{out}/rule_checks")

    def publish(name: str, build: Callable[[], DataFrame], date_col: str = "acct_period") -> None:
        steps.once(f"{name}_published", lambda: publish_months(build(), f"{out}/{name}", date_col, months))

    def revenue_step() -> DataFrame:
        revenue = steps.table("revenue", lambda: L.revenue_lines(w.revenue_docs, w.alloc_rules, w.org_units, months))
        publish("bus_revenue", lambda: spread_pool(
            revenue, rates, date_col="acct_period", amounts=("mo_amt", "orig_curr_amt", "tax_amt")).select(*L.REVENUE_OUTPUT))
        return revenue

    def expense_step() -> DataFrame:
        expense = steps.table("expense", lambda: L.allocate_expense(
            w.expense_docs, w.alloc_rules, w.org_units, rates, months))
        publish("bus_expense", lambda: expense)
        return expense

    def other_step() -> DataFrame:
        return steps.table("other", lambda: L.other_pnl_ledger(
            w.pnl_docs, w.alloc_rules, w.org_units, months))

    def company_statement() -> DataFrame:
        return S.company_profit(S.company_ledger(w.revenue_docs, w.expense_docs, w.pnl_docs, w.elim_balances, months))

    def line_ledger() -> DataFrame:
        in_year = E.eliminations_in_year(w.elim_balances, months, with_row_ids=False)
        ledger = steps.table("line_ledger", lambda: S.business_line_ledger(revenue, expense, other, in_year))
        return ledger.unionByName(S.saved_ledger_rows(J.ledger_journals(ledger, w.alloc_rules, rates), "journal"))

    # Allocations, rule checks and the company statement do not depend on one
    # another: they run as concurrent jobs.  The business-line ledger waits
    # for the three ledgers it unions, and its statement for the ledger.
    with open_partitions(spark, len(months)), ThreadPoolExecutor(max_workers=8) as pool:
        revenue_f, expense_f, other_f = pool.submit(revenue_step), pool.submit(expense_step), pool.submit(other_step)
        side = [
            pool.submit(steps.once, "rules_checked", rule_checks),
            pool.submit(publish, "company_profit", company_statement, "period"),
            pool.submit(publish, "bus_receivable", lambda: L.allocate_receivables(
                w.receivable_docs, w.alloc_rules, w.org_units, months)),
            pool.submit(publish, "bus_inventory", lambda: L.allocate_inventory(w.stock_docs, w.org_units, months)),
            pool.submit(publish, "bus_in_transit", lambda: L.allocate_in_transit(w.stock_docs, w.org_units, months))]
        revenue, expense, other = revenue_f.result(), expense_f.result(), other_f.result()
        publish("bus_profit_bd", line_ledger, "date")
        publish("business_line_profit", lambda: S.line_statement(
            spark.read.parquet(f"{out}/bus_profit_bd").where(in_months("date", months)).drop("month")), "period")
        for future in side:
            future.result()
    return spark.read.parquet(f"{out}/business_line_profit").where(in_months("period", months)).drop("month")


EAV_KEYS = ("ledger", "source_no", "unique_lvl", "period", "unattributed")


def _eav(rows: DataFrame, ledger: str, period_col: str, attributes) -> DataFrame:
    unit = F.col("unique_lvl")
    flagged = rows.select(
        F.lit(ledger).alias("ledger"), "source_no", "unique_lvl", F.col(period_col).alias("period"),
        (unit.isNull() | unit.contains(C.UNATTRIBUTED_MARK)).alias("unattributed"),
        *[F.col(a).cast("string").alias(a) for a in attributes])
    return flagged.unpivot(list(EAV_KEYS), list(attributes), "attribute", "value")


def eav_staging(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """A period's expense, revenue, other P&L and receivable rows as entity-attribute-value rows.

    One row per source row and attribute, with the value as text, so rows
    of different ledgers share one staging layout for manual allocation
    entry.  ``unattributed`` marks rows whose unit is null or unattributed.
    """
    w = Warehouse(spark, root)
    months = resolve_months(start_month, end_month)
    expense = _eav(w.expense_docs.where(in_months("acct_period", months)), "expense", "acct_period",
                   ("fin_con", "fin_ind", "prim_subj", "exp_item_code", "exp_amt"))
    revenue = _eav(w.revenue_docs.where(in_months("acct_period", months)), "revenue", "acct_period",
                   ("fin_con", "fin_ind", C.REVENUE_AMOUNT) + C.REVENUE_COST_COLUMNS)
    other = _eav(w.pnl_docs.where(in_months("date", months)), "other", "date",
                 ("fin_con", "fin_ind", "prim_subj", "mo_amt"))
    receivable = _eav(w.receivable_docs.where(in_months("acct_period", months)), "receivable", "acct_period",
                      C.RECEIVABLE_MEASURES)
    return expense.unionByName(revenue).unionByName(other).unionByName(receivable)
