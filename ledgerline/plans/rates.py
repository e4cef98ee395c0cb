"""Shared-rate jobs: drivers, composite rates, budget calendars and the rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.periods import month_span, month_start, parse_month, resolve_months
from ledgerline.operators import ledgers as L
from ledgerline.operators import rates as R
from ledgerline.plans import statements as statement_jobs
from ledgerline.sources.sinks import append_rows, path_exists, replace_period
from ledgerline.session import reliable_checkpoint, scratch_path
from ledgerline.sources.tables import Warehouse


def payroll_headcount(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Payroll headcount per month and front- or middle-office unit."""
    w = Warehouse(spark, root)
    return R.payroll_headcount(w.payroll_counts, w.org_units, resolve_months(start_month, end_month))


def labour_cost_share(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Each line's signed share of a front- or middle-office unit's allocated labour expense."""
    w = Warehouse(spark, root)
    months = resolve_months(start_month, end_month)
    allocated = L.allocate_expense(w.expense_docs, w.alloc_rules, w.org_units, w.line_rates, months)
    return R.labour_cost_share(allocated, w.expense_items, w.org_units)


def headcount_allocation(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Payroll headcount spread over business lines by labour-cost shares."""
    heads = payroll_headcount(spark, root, start_month, end_month)
    shares = labour_cost_share(spark, root, start_month, end_month)
    return R.headcount_allocation(heads, shares)


def financial_drivers(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Revenue, gross and net profit per month and line, from the company statement by the unit's line."""
    w = Warehouse(spark, root)
    statement = statement_jobs.company_profit(spark, root, start_month, end_month)
    return R.financial_drivers(statement, w.org_units, line_from_org=True)


def _components(spark, root, start_month, end_month) -> DataFrame:
    return R.rate_components(financial_drivers(spark, root, start_month, end_month),
                             headcount_allocation(spark, root, start_month, end_month))


def composite_rate(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Composite shared-cost rate per month and line: the mean of its four driver shares."""
    return _components(spark, root, start_month, end_month).select("date", "bus_line", "rate")


def rate_breakdown(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Per month, lines by descending composite rate with their shares and drivers."""
    return R.rate_breakdown(_components(spark, root, start_month, end_month))


def rate_carry_forward(spark: SparkSession, root: str, target_months=None) -> DataFrame:
    """Latest rate set copied to each target month (default: every gap in the table) without rates."""
    return R.rate_carry_forward(Warehouse(spark, root).line_rates, target_months)


# The shared-rate table: (bus_line, date, rate), partitioned by month.

def write_rate_table(rates: DataFrame, path: str) -> None:
    rates.select("bus_line", "date", "rate").withColumn("month", month_start("date")) \
        .write.mode("errorifexists").partitionBy("month").parquet(path)


def read_rate_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("bus_line", "date", "rate")


def replace_rate_months(rates: DataFrame, path: str, months) -> None:
    """Replace the given months of the rate table with ``rates``; months left empty are cleared."""
    replace_period(rates.select("bus_line", "date", "rate").withColumn("month", month_start("date")),
                   path, months)


def sync_budget_rates(budget: DataFrame, path: str, start_month, end_month) -> bool:
    """Overwrite the range's months of the rate table with the latest composite-rate budget.

    Nothing is written when start is after end or no budget exists, so a
    missing budget never clears rates.  Rerunning gives the same table.
    Returns whether the table was written.
    """
    if parse_month(start_month) > parse_month(end_month):
        return False
    calendar = R.budget_rate_calendar(budget, start_month, end_month)
    if calendar.isEmpty():
        return False
    replace_rate_months(calendar, path, month_span(start_month, end_month))
    return True


def carry_forward_rates(path: str, spark: SparkSession, target_months=None) -> DataFrame:
    """Append the latest rate set to target months of the rate table that have none.

    The copies are checkpointed before the append so the write never reads
    the table it is adding to.
    """
    copies = reliable_checkpoint(R.rate_carry_forward(read_rate_table(spark, path), target_months))
    append_rows(copies.withColumn("month", month_start("date")), path, ["month"])
    return copies


def rate_refresh(spark: SparkSession, root: str, start_month=None, end_month=None,
                 target: str | None = None) -> DataFrame:
    """Recompute composite rates from actuals and replace those months in the rate table at ``target``.

    A new table starts from the warehouse's rates; without ``target`` it goes to a new folder under the
    session's checkpoint root.  Returns the whole table.

    Drivers come from the business-line statement: each row's own line,
    front- and middle-office units only.
    """
    w = Warehouse(spark, root)
    months = resolve_months(start_month, end_month)
    statement = statement_jobs.business_line_profit(spark, root, start_month, end_month)
    financial = R.financial_drivers(statement, w.org_units, line_from_org=False)
    heads = headcount_allocation(spark, root, start_month, end_month)
    rates = R.composite_rate(financial, heads)
    target = target or scratch_path(spark, "line-rates")
    if not path_exists(spark, target):
        write_rate_table(w.line_rates, target)
    if months is None:
        months = [r[0] for r in rates.select(month_start("date")).distinct().collect()]
    replace_rate_months(rates, target, months)
    return read_rate_table(spark, target)
