"""Budget jobs: map six planning feeds and publish them as one report-date batch.

Every budget is mapped before anything is written, so a code without a target publishes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.periods import in_months, month_span
from ledgerline.operators import budget as B
from ledgerline.operators import eliminations as E
from ledgerline.operators import ledgers as L
from ledgerline.operators.comparisons import VOLUME_ACTUAL_PARTS
from ledgerline.operators.transforms import conform_columns
from ledgerline.plans.statements import business_line_profit
from ledgerline.session import scratch_path
from ledgerline.sources.sinks import replace_version
from ledgerline.sources.tables import Warehouse

BUDGET_TABLES = {
    "expense": "bud_expense", "income": "bud_income", "headcount": "bud_personnel",
    "volume": "bud_cash_flow", "profit": "bud_profit", "rates": "bud_bus_shared_rate",
}
ELIMINATION_LABEL = "集团抵销"  # text of descriptive columns on elimination rows
ELIMINATION_ITEM = "F99"  # expense item code of elimination rows
ELIMINATION_MATERIAL = "PD99"  # product code of elimination rows
YEAR, SOURCE_VERSION = 2025, "B2501"


def budget_extract(spark: SparkSession, root: str, year: int = YEAR, source_version: str = SOURCE_VERSION) -> DataFrame:
    """Rows of all six planning feeds of a year and version, with their dates and expense keys."""
    return B.extract_plan(Warehouse(spark, root).plan_lines, str(year), source_version)


def strict_mapping(spark: SparkSession, root: str, year: int = YEAR, source_version: str = SOURCE_VERSION,
                   reject_dir: str | None = None, feeds=tuple(B.FEED_DIMENSIONS)) -> DataFrame:
    """Planning rows with the target of every code; stops and exports the misses if a code has none."""
    w = Warehouse(spark, root)
    return B.strict_mapping(B.extract_plan(w.plan_lines, str(year), source_version, feeds), w.code_maps, reject_dir)


def reject_export(spark: SparkSession, root: str, year: int = YEAR, source_version: str = "B2507") -> DataFrame:
    """The exported rows of the first dimension that lacks codes of a plan version; none if all codes are mapped."""
    try:
        return strict_mapping(spark, root, year, source_version).where(F.lit(False)).drop(*B.DIMENSIONS)
    except B.UnmappedCodesError as failure:
        return spark.read.option("header", True).csv(failure.path)


def _one(spark: SparkSession, root: str, feed: str, year: int, source_version: str, version: str | None) -> DataFrame:
    return B.BUDGETS[feed](strict_mapping(spark, root, year, source_version, feeds=(feed,)), version or source_version)


def expense_budget(spark: SparkSession, root: str, year: int = YEAR, source_version: str = SOURCE_VERSION, version: str | None = None) -> DataFrame:
    """The expense plan by unit, account and expense item."""
    return _one(spark, root, "expense", year, source_version, version)


def income_budget(spark: SparkSession, root: str, year: int = YEAR, source_version: str = SOURCE_VERSION, version: str | None = None) -> DataFrame:
    """The income plan by customer, indicator, unit and product."""
    return _one(spark, root, "income", year, source_version, version)


def headcount_budget(spark: SparkSession, root: str, year: int = YEAR, source_version: str = SOURCE_VERSION, version: str | None = None) -> DataFrame:
    """Planned people at month end by unit, department and line."""
    return _one(spark, root, "headcount", year, source_version, version)


def volume_budget(spark: SparkSession, root: str, year: int = YEAR, source_version: str = SOURCE_VERSION, version: str | None = None) -> DataFrame:
    """Planned transaction volume by org and product code."""
    return _one(spark, root, "volume", year, source_version, version)


def profit_budget(spark: SparkSession, root: str, year: int = YEAR, source_version: str = SOURCE_VERSION, version: str | None = None) -> DataFrame:
    """The profit plan by unit, line and account."""
    return _one(spark, root, "profit", year, source_version, version)


def rate_budget(spark: SparkSession, root: str, year: int = YEAR, source_version: str = SOURCE_VERSION, version: str | None = None) -> DataFrame:
    """Planned yearly rates by indicator and line."""
    return _one(spark, root, "rates", year, source_version, version)


def publish_budgets(budgets: Mapping[str, DataFrame], target: str, report_date: dt.date,
                    header_map: Mapping[str, str] | None = None) -> DataFrame:
    """Recode retired lines, rename columns and replace the (report date, version) batch of each table.

    The tables are independent writes, submitted as concurrent jobs.  Returns the published rows of all of them,
    tagged by ``table``.
    """
    def publish(feed: str) -> DataFrame:
        path = f"{target.rstrip('/')}/{BUDGET_TABLES[feed]}"
        batch = B.recode_retired_lines(budgets[feed]).withColumn("report_date", F.lit(report_date).cast("date"))
        batch = conform_columns(batch, {k: v for k, v in (header_map or {}).items() if k not in ("report_date", "version")}, [])
        versions = [row.version for row in batch.select("version").distinct().collect()]
        replace_version(batch, path, ("report_date", "version"))
        stored = batch.sparkSession.read.schema(batch.schema).parquet(path)
        return stored.where((F.col("report_date") == F.lit(report_date)) & F.col("version").isin(*versions)).withColumn(
            "table", F.lit(BUDGET_TABLES[feed]))

    with ThreadPoolExecutor(max_workers=max(1, len(budgets))) as pool:
        tables = list(pool.map(publish, budgets))
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table, allowMissingColumns=True)
    return out


def expense_actuals(allocated_expense: DataFrame, monthly_eliminations: DataFrame) -> DataFrame:
    """Allocated expense by posting unit, plus eliminations of the four period expenses, in plan layout."""
    spent = allocated_expense.select(
        F.col("source_lvl").alias("unique_lvl"), "bus_line", F.col("prim_subj").alias("account_name"),
        F.col("exp_item_code").alias("item_code"), F.col("acct_period").alias("date"),
        F.col("exp_amt").alias("amount"))
    elim = monthly_eliminations.where(F.col("subj_name").isin(*C.PERIOD_EXPENSE_ACCOUNTS)).select(
        "unique_lvl", F.lit(C.ELIMINATION_LINE).alias("bus_line"), F.col("subj_name").alias("account_name"),
        F.lit(ELIMINATION_ITEM).alias("item_code"), F.lit(ELIMINATION_LABEL).alias("item_name"), "date",
        F.col("offset_num").alias("amount"))
    return spent.unionByName(elim, allowMissingColumns=True)


def income_actuals(allocated_revenue: DataFrame, monthly_eliminations: DataFrame) -> DataFrame:
    """Allocated revenue and cost by posting unit, plus their eliminations, in plan layout."""
    sold = allocated_revenue.select(
        F.col("source_lvl").alias("unique_lvl"), "bus_line", F.col("prim_subj").alias("account"),
        F.col("acct_period").alias("date"), F.col("mo_amt").alias("amount"))
    elim = monthly_eliminations.where(F.col("subj_name").isin(C.ACC_REVENUE, C.ACC_COST)).select(
        "unique_lvl", F.lit(C.ELIMINATION_LINE).alias("bus_line"), F.col("subj_name").alias("account"), "date",
        F.col("offset_num").alias("amount"), F.lit(ELIMINATION_MATERIAL).alias("product_code"),
        *[F.lit(ELIMINATION_LABEL).alias(c) for c in ("product_group", "cust_category", "cust_name", "region",
                                                       "revenue_major")])
    return sold.unionByName(elim, allowMissingColumns=True)


def headcount_actuals(payroll: DataFrame) -> DataFrame:
    """Headcount of every class in plan layout."""
    return payroll.select("unique_lvl", F.col("class").alias("dept_name"), "date",
                          F.col("num_people").alias("heads"))


def profit_actuals(line_statement: DataFrame) -> DataFrame:
    """The business-line statement, eliminations and indicators included, in plan layout."""
    return line_statement.select("unique_lvl", "bus_line", F.col("prim_subj").alias("account"),
                                 F.col("period").alias("date"), "amt").withColumnRenamed("amt", "amount")


def volume_actuals(plan_lines: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Actual transaction volume in plan layout; products without a code keep their rows."""
    codes = code_maps.where(F.col("dimension") == B.DIMENSIONS["volume_product"][0]).select(
        F.col("code").alias("prod_name"), F.col("target").alias("product_code"))
    return plan_lines.where("feed = 'volume_actual'").join(codes, "prod_name", "left").select(
        "org_name", F.col("prod_name").alias("product_name"), "product_code", B.plan_date(F.col("year"), F.col("period")).alias("date"),
        (F.col("amt") / VOLUME_ACTUAL_PARTS).cast(C.MONEY).alias("amount"))


def annual_budget(spark: SparkSession, root: str, year: int = YEAR, source_version: str = SOURCE_VERSION, version: str | None = None,
                  report_date: dt.date | None = None, target: str | None = None, header_map: Mapping[str, str] | None = None) -> DataFrame:
    """Publish all six budgets of a year as one batch, and return its rows."""
    mapped = strict_mapping(spark, root, year, source_version)
    budgets = {feed: shape(mapped, version or f"{year}-annual") for feed, shape in B.BUDGETS.items()}
    return publish_budgets(budgets, target or scratch_path(spark, "budgets"), report_date or dt.date(year, 1, 1), header_map)


def midyear_forecast(spark: SparkSession, root: str, year: int = YEAR, source_version: str = SOURCE_VERSION, version: str | None = None,
                     report_date: dt.date | None = None, target: str | None = None, header_map: Mapping[str, str] | None = None,
                     first_plan_month: dt.date | None = None) -> DataFrame:
    """Publish a forecast as one batch: what happened before ``first_plan_month`` (July), and the plan from then on.

    Rates hold for the whole year and come from the plan.
    """
    w = Warehouse(spark, root)
    version, first = version or f"{year}-midyear", first_plan_month or dt.date(year, 7, 1)
    mapped = strict_mapping(spark, root, year, source_version)
    past = [month for month in month_span(dt.date(year, 1, 1), first) if month < first]
    monthly = E.eliminations_history(w.elim_balances).where(in_months("date", past))
    actuals = {
        "expense": expense_actuals(L.allocate_expense(w.expense_docs, w.alloc_rules, w.org_units, w.line_rates, past), monthly),
        "income": income_actuals(L.allocate_revenue(w.revenue_docs, w.alloc_rules, w.org_units, w.line_rates, past), monthly),
        "headcount": headcount_actuals(w.payroll_counts.where(in_months("date", past))),
        "volume": volume_actuals(w.plan_lines, w.code_maps),
        "profit": profit_actuals(business_line_profit(spark, root, past[0], past[-1])),
    }
    budgets = {feed: shape(mapped, version) for feed, shape in B.BUDGETS.items()}
    for feed, actual in actuals.items():
        budgets[feed] = B.splice_midyear(budgets[feed], actual.withColumn("version", F.lit(version)), first)
    return publish_budgets(budgets, target or scratch_path(spark, "budgets"), report_date or first, header_map)


BUDGET_JOBS = {"annual": annual_budget, "midyear": midyear_forecast}


def budget_update(spark: SparkSession, root: str, budget_type: str = "annual", **options) -> DataFrame:
    """Publish the annual or the mid-year budgets, and report rows and amounts per table and month.

    ``options`` are those of ``annual_budget`` and ``midyear_forecast``.
    """
    if budget_type not in BUDGET_JOBS:
        raise ValueError(f"budget_type must be one of {tuple(BUDGET_JOBS)}, not {budget_type!r}")
    published = BUDGET_JOBS[budget_type](spark, root, **options)
    return published.groupBy("table", "report_date", "version", "date").agg(
        F.count("*").alias("rows"), F.sum(F.coalesce("amount", "heads", "amt")).cast(C.MONEY).alias("total"))
