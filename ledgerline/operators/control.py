"""Control reports: profit over time, capital tied up, amounts lost in allocation, and spending against budget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.periods import month_start

#: Reported measures of working capital: the ledger each comes from and the columns it adds up.
CAPITAL = {
    "receivable": ("receivable", ("ar_balance",)), "overdue": ("receivable", ("ovd_amt",)),
    "inventory": ("inventory", ("ref_amt",)), "aged_inventory": ("inventory", ("amt_1_2y", "amt_2_3y", "amt_3y_plus")),
    "in_transit": ("in_transit", ("order_amount",)), "unreceived": ("in_transit", ("unreceived_inventory",)),
}
#: Smallest gap between posted and allocated amounts that is reported.
LEAST_GAP = "0.01"


def _total(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(C.MONEY)


def profit_trend(line_totals: DataFrame) -> DataFrame:
    """Each line's profit indicators by month against the month before, the year before and both years to date.

    ``line_totals`` are the statement's totals per month and line.  A line has a row for every month between the first
    and the last one of any line; values that would reach before the first month are null.
    """
    found = line_totals.where("kind = 'indicator'")
    first, last = found.select(F.min("month")).scalar(), found.select(F.max("month")).scalar()
    months = found.select("bus_line").distinct().select("bus_line", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    rows = months.select("bus_line", "month", F.explode(F.array(*map(F.lit, C.INDICATORS))).alias("item"), F.lit(None).cast(C.MONEY).alias("amt"))
    every = (rows.unionByName(found.select("bus_line", "month", "item", "amt"))
             .groupBy("bus_line", "item", "month").agg(_total("amt").alias("amt")))
    by_month = Window.partitionBy("bus_line", "item").orderBy("month")
    to_date = Window.partitionBy("bus_line", "item", F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = every.withColumn("ytd_amt", F.sum("amt").over(to_date).cast(C.MONEY))
    whole_year = F.trunc(F.add_months("month", -12), "year") >= first
    return sums.select(
        "month", "bus_line", "item", "amt", F.lag("amt").over(by_month).alias("prev_amt"), F.lag("amt", 12).over(by_month).alias("last_year_amt"),
        "ytd_amt", F.when(whole_year, F.lag("ytd_amt", 12).over(by_month)).alias("last_year_ytd_amt"))


def working_capital(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Receivables and stock that each business line ties up per month, from the allocated balance ledgers."""
    parts = None
    for name, rows in ledgers.items():
        sums = {measure: sum(F.coalesce(F.col(c), F.lit(0)) for c in columns) for measure, (ledger, columns) in CAPITAL.items() if ledger == name}
        part = rows.select(month_start("acct_period").alias("month"), "bus_line", *[total.alias(measure) for measure, total in sums.items()])
        parts = part if parts is None else parts.unionByName(part, allowMissingColumns=True)
    totals = parts.groupBy("month", "bus_line").agg(*[_total(measure).alias(measure) for measure in CAPITAL])
    return totals.where(" or ".join(f"{measure} != 0" for measure in CAPITAL))


def allocation_leaks(ledgers: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Documents whose allocated amounts miss what was posted, per ledger and month.

    Each ledger gives its posted and its allocated rows, both with ``source_no``, ``date`` and ``amt``.  The gap is
    positive for amounts that were lost and negative for those allocated more than once.
    """
    rows = None
    for name, sides in ledgers.items():
        for side, df in zip(("posted_amt", "allocated_amt"), sides, strict=True):
            part = df.select(F.lit(name).alias("ledger"), "source_no", month_start("date").alias("month"), F.col("amt").alias(side))
            rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    sums = rows.groupBy("ledger", "source_no", "month").agg(_total("posted_amt").alias("posted_amt"), _total("allocated_amt").alias("allocated_amt"))
    gap = (F.col("posted_amt") - F.col("allocated_amt")).cast(C.MONEY)
    return sums.withColumn("gap", gap).where(F.abs("gap") >= F.lit(LEAST_GAP).cast(C.MONEY))


def expense_control(plan: DataFrame, expense: DataFrame, items: DataFrame) -> DataFrame:
    """Spending against the expense budget per unit, account, nature and month, with what is left for the year.

    Both sides have ``unit``, ``account``, ``item``, ``month`` and ``amt``.
    """
    keys: Sequence[str] = ("unit", "account", "nature", "month")
    natures = items.select(F.col("encoding").alias("item"), F.col("exp_nature").alias("nature"))
    rows = (plan.withColumnRenamed("amt", "plan_amt").unionByName(expense.withColumnRenamed("amt", "actual_amt"), allowMissingColumns=True)
            .groupBy("unit", "account", "item", "month").agg(_total("plan_amt").alias("plan_amt"), _total("actual_amt").alias("actual_amt")))
    sums = rows.join(natures, "item", "left").groupBy(*keys).agg(_total("plan_amt").alias("plan_amt"), _total("actual_amt").alias("actual_amt"))
    year = Window.partitionBy("unit", "account", "nature")
    to_date = year.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    spent = F.sum("actual_amt").over(to_date)
    return sums.select(*keys, "plan_amt", "actual_amt", F.sum("plan_amt").over(to_date).cast(C.MONEY).alias("ytd_plan"),
                       spent.cast(C.MONEY).alias("ytd_actual"), (F.sum("plan_amt").over(year) - spent).cast(C.MONEY).alias("year_left"))
