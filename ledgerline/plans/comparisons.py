"""Jobs that compare the close with plans, with an earlier close and with the company's own statement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.periods import in_months, resolve_months, year_to_date
from ledgerline.operators import comparisons as K
from ledgerline.operators import monitoring as M
from ledgerline.operators import statements as S
from ledgerline.plans.close import monthly_close
from ledgerline.plans.rates import read_rate_table
from ledgerline.plans.recon import recon_balances
from ledgerline.plans.statements import posted_line_ledger
from ledgerline.session import scratch_path
from ledgerline.sources.tables import Warehouse

RESTATED_SINCE = dt.datetime(2025, 10, 1)


def restated_close(spark: SparkSession, root: str, as_of: dt.datetime = RESTATED_SINCE, target: str | None = None) -> DataFrame:
    """Close the months again that changed after ``as_of``, and show how each business line's profit moved.

    Only the months with later revenue or expense postings are closed; the tables under ``target`` keep all other
    months as they are.  One row per month, line and account or indicator whose amount differs from what the rows
    known at ``as_of`` give.
    """
    w = Warehouse(spark, root)
    known = F.col("last_modified") <= F.lit(as_of).cast("timestamp_ntz")
    changed = M.restated_months({"revenue": w.revenue_docs, "expense": w.expense_docs}, as_of)
    months = sorted({row.month for row in changed.select("month").collect()})
    out, rates = (target or scratch_path(spark, "restated-close")).rstrip("/"), w.line_rates
    if months:
        monthly_close(spark, root, months=months, target=out)
        after = spark.read.parquet(f"{out}/bus_profit_bd").where(in_months("month", months))
        rates = read_rate_table(spark, f"{out}/shared_rates")
    else:
        after = posted_line_ledger(w, months)
    earlier = w.replacing(revenue_docs=w.revenue_docs.where(known), expense_docs=w.expense_docs.where(known), line_rates=rates)
    before = posted_line_ledger(earlier, months)
    return K.restated_profit(K.month_totals(S.line_rows(before), "bus_line"), K.month_totals(S.line_rows(after), "bus_line"))


def profit_bridge(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """The company statement against the business-line statement per month and item, and what explains the gap."""
    w = Warehouse(spark, root)
    months = resolve_months(start_month, end_month)
    company = S.company_ledger(w.revenue_docs, w.expense_docs, w.pnl_docs, w.elim_balances, months)
    return K.profit_bridge(company, S.line_rows(posted_line_ledger(w, months)))


def plan_variance(spark: SparkSession, root: str, year: int = 2025, version: str = "B2501", target: str | None = None) -> DataFrame:
    """A year's profit per line and transaction volume per product against a plan version, month by month.

    Profit-plan rows whose indicator names no account are listed in the table ``unmapped_plan`` under ``target``.
    """
    w = Warehouse(spark, root)
    misses = K.profit_plan_misses(w.plan_lines, w.code_maps, str(year), version)
    misses.write.mode("overwrite").parquet(f"{(target or scratch_path(spark, 'plan-variance')).rstrip('/')}/unmapped_plan")
    actual = K.month_totals(S.line_rows(posted_line_ledger(w, year_to_date(year, 12))), "bus_line")
    return K.plan_variance(actual, w.plan_lines, w.code_maps, str(year), version)


def plan_revision(spark: SparkSession, root: str, year: int = 2025, old_version: str = "B2501", new_version: str = "B2507") -> DataFrame:
    """What a plan revision added, dropped and changed in all six planning feeds."""
    return K.plan_revision(Warehouse(spark, root).plan_lines, str(year), old_version, new_version)


def open_differences(spark: SparkSession, root: str) -> DataFrame:
    """Intercompany balance differences as runs of months: since when each stands and how it grew."""
    return K.open_differences(recon_balances(spark, root), Warehouse(spark, root).code_maps)
