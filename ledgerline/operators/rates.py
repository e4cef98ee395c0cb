"""Shared-cost rates per business line and month.

A line's composite rate is the mean of its shares of four drivers: revenue,
gross profit, net profit and allocated payroll headcount.  Every driver is
reduced to one row per (month, line) or (month, unit) by aggregation before
any join or window, so the windows that total a month's lines only ever see
a few rows per line.  Calendars of repeated rate sets are generated with
``explode(sequence(...))`` over a scalar subquery, never with a cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.amounts import ratio, safe_ratio
from ledgerline.functions.periods import in_months, month_start

DRIVERS = ("revenue", "gross_profit", "net_profit", "personnel_count")
SHARES = ("revenue_share", "gross_share", "net_share", "headcount_share")


def driver_units(org: DataFrame) -> DataFrame:
    """Front- and middle-office units, with their org line."""
    return org.where(F.col("category").isin(*C.DRIVER_OFFICES)).select(
        F.col("unique_lvl").alias("_unit"), F.col("bus_line").alias("_org_line"))


def payroll_headcount(payroll: DataFrame, org: DataFrame, months=None) -> DataFrame:
    """Payroll headcount per month and front- or middle-office unit; repeated keys add."""
    rows = payroll.where((F.col("class") == C.PAYROLL_CLASS) & in_months("date", months))
    rows = rows.join(driver_units(org), F.col("unique_lvl") == F.col("_unit"), "left_semi")
    return rows.groupBy("date", "unique_lvl").agg(F.sum("num_people").cast(C.MONEY).alias("person_count"))


def labour_cost_share(allocated_expense: DataFrame, items: DataFrame, org: DataFrame) -> DataFrame:
    """Each line's signed share of a front- or middle-office unit's labour expense per month.

    A zero unit total gives no share; null and zero shares are dropped.
    """
    labour = items.where(F.col("exp_nature") == C.LABOUR_NATURE).select(
        F.col("encoding").alias("_code"))
    rows = allocated_expense.join(labour, F.col("exp_item_code") == F.col("_code"), "left_semi")
    rows = rows.join(driver_units(org), F.col("unique_lvl") == F.col("_unit"), "left_semi")
    lines = rows.groupBy(F.col("acct_period").alias("date"), "unique_lvl", "bus_line").agg(
        F.sum("exp_amt").alias("_line_sum"))
    unit_total = F.sum("_line_sum").over(Window.partitionBy("date", "unique_lvl"))
    shares = lines.withColumn("expense_ratio", safe_ratio(F.col("_line_sum"), unit_total))
    return shares.where(F.col("expense_ratio").isNotNull() & (F.col("expense_ratio") != 0)) \
        .select("date", "unique_lvl", "bus_line", "expense_ratio")


def headcount_allocation(headcount: DataFrame, shares: DataFrame) -> DataFrame:
    """Headcount spread over lines by labour-cost shares, summed per month and line."""
    joined = headcount.join(shares, ["date", "unique_lvl"])
    people = (F.col("person_count").cast("double") * F.col("expense_ratio"))
    rows = joined.select("date", "bus_line", people.alias("_people")) \
        .where(F.col("_people").isNotNull() & (F.col("_people") != 0))
    out = rows.groupBy("date", "bus_line").agg(F.sum("_people").alias("personnel_count"))
    return out.where(F.col("bus_line").isNotNull())


def financial_drivers(statement: DataFrame, org: DataFrame, *, line_from_org: bool) -> DataFrame:
    """Revenue, gross and net profit per month and line of front- and middle-office units.

    ``statement`` has ``unique_lvl, period, prim_subj, kind, amt`` and, for
    a business-line statement, ``bus_line``.  With ``line_from_org`` the
    unit's org line is the row's line.  Pool and elimination lines, and null
    or zero amounts, are left out.
    """
    picked = statement.where(
        ((F.col("prim_subj") == C.ACC_REVENUE) & (F.col("kind") == "detail"))
        | ((F.col("kind") == "indicator") & F.col("prim_subj").isin(C.IND_GROSS, C.IND_NET)))
    picked = picked.join(driver_units(org), F.col("unique_lvl") == F.col("_unit"))
    line = F.col("_org_line") if line_from_org else F.col("bus_line")
    picked = picked.select(F.col("period").alias("date"), line.alias("_line"), "prim_subj", "amt")
    picked = picked.where(~F.col("_line").isin(C.POOL_LINE, C.ELIMINATION_LINE)
                          & F.col("amt").isNotNull() & (F.col("amt") != 0))

    def measure(account: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("prim_subj") == account, F.col("amt"))), F.lit(0)).cast(C.MONEY)

    return picked.groupBy("date", F.col("_line").alias("bus_line")).agg(
        measure(C.ACC_REVENUE).alias("revenue"),
        measure(C.IND_GROSS).alias("gross_profit"),
        measure(C.IND_NET).alias("net_profit"),
    )


def rate_components(financial: DataFrame, headcount: DataFrame) -> DataFrame:
    """Drivers and shares per month and line; the composite rate is the mean share."""
    drivers = financial.join(headcount, ["date", "bus_line"], "full")
    for d in DRIVERS:
        drivers = drivers.withColumn(d, F.coalesce(F.col(d), F.lit(0)))
    month = Window.partitionBy("date")
    for d, s in zip(DRIVERS, SHARES):
        total = F.sum(F.abs(F.col(d).cast("double"))).over(month)
        drivers = drivers.withColumn(s, F.coalesce(safe_ratio(F.abs(F.col(d).cast("double")), total), F.lit(0.0)))
    mean = sum((F.col(s) for s in SHARES), F.lit(0.0)) / F.lit(len(SHARES))
    out = drivers.withColumn("rate", ratio(mean))
    return out.where(F.col("rate") != 0).select(
        "date", "bus_line", "rate", *SHARES,
        F.col("revenue").cast(C.MONEY).alias("revenue"),
        F.col("gross_profit").cast(C.MONEY).alias("gross_profit"),
        F.col("net_profit").cast(C.MONEY).alias("net_profit"),
        F.col("personnel_count").cast("double").alias("personnel_count"))


def composite_rate(financial: DataFrame, headcount: DataFrame) -> DataFrame:
    return rate_components(financial, headcount).select("date", "bus_line", "rate")


def rate_breakdown(components: DataFrame) -> DataFrame:
    """Lines of each month by descending composite rate with their shares and drivers."""
    w = Window.partitionBy("date").orderBy(F.col("rate").desc(), F.col("bus_line").asc())
    return components.withColumn("position", F.row_number().over(w)).select(
        "date", "bus_line", "position", "rate", *SHARES, "revenue", "gross_profit", "net_profit",
        "personnel_count")


def latest_budget_rates(budget: DataFrame) -> DataFrame:
    """Rows of the latest composite-rate budget dated on a 1st of a month."""
    eligible = budget.where((F.col("indicator") == C.COMPOSITE_RATE_INDICATOR)
                            & (F.dayofmonth("report_date") == 1))
    latest = eligible.select(F.max("report_date")).scalar()
    return eligible.where(F.col("report_date") == latest)


def budget_rate_calendar(budget: DataFrame, start_month, end_month) -> DataFrame:
    """The latest composite-rate budget repeated on the 1st of every month of the range."""
    from ledgerline.functions.periods import parse_month

    first, last = parse_month(start_month), parse_month(end_month)
    rows = latest_budget_rates(budget)
    if first > last:
        return rows.limit(0).select(F.col("report_date").alias("date"), "bus_line",
                                    F.col("amt").cast(C.RATIO).alias("rate"))
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    return rows.select(F.explode(months).alias("date"), "bus_line",
                       F.coalesce(F.col("amt"), F.lit(0)).cast(C.RATIO).alias("rate"))


def missing_rate_months(rates: DataFrame, target_months: Sequence | None = None) -> DataFrame:
    """Target months (default: every month of the table's span) that hold no rate row."""
    spark = rates.sparkSession
    if target_months is None:
        span = rates.select(F.explode(F.sequence(
            month_start(F.min("date")), month_start(F.max("date")), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    else:
        from ledgerline.functions.periods import parse_month
        span = spark.createDataFrame([(parse_month(m),) for m in target_months], "month date")
    present = rates.select(month_start("date").alias("month")).distinct()
    return span.join(present, "month", "left_anti")


def rate_carry_forward(rates: DataFrame, target_months: Sequence | None = None) -> DataFrame:
    """Copies of the table's latest rate set, dated the 1st of each target month without rates."""
    missing = missing_rate_months(rates, target_months)
    months = missing.select(F.sort_array(F.collect_list("month"))).scalar()
    latest = rates.where(F.col("date") == rates.select(F.max("date")).scalar())
    return latest.select("bus_line", F.explode(months).alias("date"), "rate")
