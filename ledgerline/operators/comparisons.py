"""Reports that set two views of the same figures against each other.

Both sides become rows of one key with an amount in their own column, and one
aggregation adds them up.  A side that lacks a key counts 0, null keys meet,
and no join is needed, so a hot key reaches the shuffle as partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.text import unicode_trim
from ledgerline.operators.budget import PENDING_LINE, PROFIT_EXCLUDED_ACCOUNT, VOLUME_ACCOUNT, VOLUME_UNIT, plan_date
from ledgerline.operators.statements import profit_statement

#: Planning feeds that a revision may change, and the columns that hold their org and their code.
PLAN_FEEDS = ("expense", "income", "headcount", "volume", "profit", "rates")
PLAN_CODES = {"expense": "subj_code", "income": "ind_code", "profit": "ind_code", "rates": "ind_code", "volume": "prod_name"}
#: Actual transaction volumes are recorded in hundredths.
VOLUME_ACTUAL_PARTS = 100


def _total(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(C.MONEY)


def month_totals(rows: DataFrame, *keys: str) -> DataFrame:
    """The profit statement per month and further keys, from rows with ``period``, ``prim_subj`` and ``amt``."""
    return profit_statement(rows, ["period", *keys]).withColumnsRenamed({"period": "month", "prim_subj": "item"})


def profit_bridge(company_ledger: DataFrame, line_rows: DataFrame) -> DataFrame:
    """Per month and account or indicator: the company's amount, the lines' amount and what explains the gap.

    ``unattributed_amt`` is what allocation cannot reach, because the unit is null or marked unattributed;
    for an indicator its formula is applied to those amounts.  ``other_gap`` is what then remains.
    """
    unit = F.col("unique_lvl")
    lost = (F.col("class") != C.LEDGER_ELIMINATION) & (unit.isNull() | unit.contains(C.UNATTRIBUTED_MARK))
    company = month_totals(company_ledger.withColumn("lost", lost), "lost").select(
        "month", "kind", "item", F.col("amt").alias("company_amt"), F.lit(None).cast(C.MONEY).alias("line_amt"),
        F.when(F.col("lost"), F.col("amt")).alias("unattributed_amt"))
    lines = month_totals(line_rows).select("month", "kind", "item", F.col("amt").alias("line_amt"))
    sums = company.unionByName(lines, allowMissingColumns=True).groupBy("month", "kind", "item").agg(
        *[_total(name).alias(name) for name in ("company_amt", "line_amt", "unattributed_amt")])
    gap = F.col("company_amt") - F.col("line_amt") - F.col("unattributed_amt")
    return sums.withColumn("other_gap", gap.cast(C.MONEY))


def restated_profit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months, lines and items whose amount differs between two ``month_totals`` of the business lines."""
    keys = ["month", "bus_line", "item"]
    sums = (before.select(*keys, F.col("amt").alias("before_amt"))
            .unionByName(after.select(*keys, F.col("amt").alias("after_amt")), allowMissingColumns=True)
            .groupBy(*keys).agg(_total("before_amt").alias("before_amt"), _total("after_amt").alias("after_amt")))
    return sums.where("before_amt != after_amt").withColumn("change", (F.col("after_amt") - F.col("before_amt")).cast(C.MONEY))


def plan_revision(plan_lines: DataFrame, year: str, old_version: str, new_version: str) -> DataFrame:
    """Keys that a plan revision added, dropped or changed, over all planning feeds."""
    feed, new = F.col("feed"), F.col("version") == new_version
    code = F.lit(None).cast("string")
    for name, column in PLAN_CODES.items():
        code = F.when(feed == name, F.col(column)).otherwise(code)
    rows = plan_lines.where(feed.isin(*PLAN_FEEDS) & (F.col("year") == str(year)) & F.col("version").isin(old_version, new_version))
    keyed = rows.select(
        "feed", F.when(feed != "rates", plan_date(F.col("year"), F.col("period"))).alias("month"),
        F.when(feed == "volume", F.col("org_name")).when(feed != "rates", F.col("org_code")).alias("org"),
        F.when(feed != "volume", F.col("bus_line")).alias("bus_line"), code.alias("code"), new.alias("new"), "amt")
    sums = keyed.groupBy("feed", "month", "org", "bus_line", "code").agg(
        _total(F.when(~F.col("new"), F.col("amt"))).alias("old_value"), _total(F.when(F.col("new"), F.col("amt"))).alias("new_value"),
        F.bool_or(~F.col("new")).alias("had"), F.bool_or("new").alias("has"))
    status = F.when(~F.col("had"), "added").when(~F.col("has"), "dropped").when(F.col("old_value") != F.col("new_value"), "changed")
    return sums.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "feed", "month", "org", "bus_line", "code", "status", "old_value", "new_value",
        (F.col("new_value") - F.col("old_value")).cast(C.MONEY).alias("change"))


def _profit_plan(plan_lines: DataFrame, code_maps: DataFrame, year: str, version: str) -> DataFrame:
    indicators = code_maps.where(F.col("dimension") == "指标").select(F.col("code").alias("ind_code"), F.col("target").alias("item"))
    plan = plan_lines.where((F.col("feed") == "profit") & (F.col("year") == str(year)) & (F.col("version") == version)
                            & ~F.col("ind_code").eqNullSafe(PROFIT_EXCLUDED_ACCOUNT))
    return plan.join(indicators, "ind_code", "left")


def profit_plan_misses(plan_lines: DataFrame, code_maps: DataFrame, year: str, version: str) -> DataFrame:
    """Rows of the profit plan whose indicator names no account."""
    return _profit_plan(plan_lines, code_maps, year, version).where(F.col("item").isNull()).drop("item")


def plan_variance(line_totals: DataFrame, plan_lines: DataFrame, code_maps: DataFrame, year: str, version: str) -> DataFrame:
    """A year's profit per business line and transaction volume per product against the plan, by month."""
    month, nothing = plan_date(F.col("year"), F.col("period")).alias("month"), F.lit(None).cast("string")
    line = F.when(F.col("bus_line") == PENDING_LINE, F.lit(C.ELIMINATION_LINE)).otherwise(F.col("bus_line"))
    of_year = plan_lines.where(F.col("year") == str(year))
    volume = of_year.where((F.col("feed") == "volume") & (F.col("version") == version) & (F.col("subj_code") == VOLUME_ACCOUNT))
    parts = [
        _profit_plan(plan_lines, code_maps, year, version).select(
            F.lit("profit").alias("part"), month, line.alias("bus_line"), "item", F.col("amt").alias("plan_amt")),
        line_totals.select(F.lit("profit").alias("part"), "month", "bus_line", "item", F.col("amt").alias("actual_amt")),
        volume.select(F.lit("volume").alias("part"), month, nothing.alias("bus_line"), F.col("prod_name").alias("item"),
                      (F.col("amt") * VOLUME_UNIT).alias("plan_amt")),
        of_year.where(F.col("feed") == "volume_actual").select(
            F.lit("volume").alias("part"), month, nothing.alias("bus_line"), F.col("prod_name").alias("item"),
            (F.col("amt") / VOLUME_ACTUAL_PARTS).alias("actual_amt"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("part", "month", "bus_line", "item").agg(
        _total("plan_amt").alias("plan_amt"), _total("actual_amt").alias("actual_amt")).withColumn(
        "variance", (F.col("actual_amt") - F.col("plan_amt")).cast(C.MONEY))


def open_differences(balances: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Balance differences that stand in consecutive months, as one row per unbroken run.

    ``balances`` are the reconciled balances, one row per key and month.  Months in a row keep the same distance to
    their place in the series, which names the run.  A run is still open if it reaches the last month reported.
    """
    dated = balances.where(F.col("date") != F.lit(C.UNPARSED_DATE).cast("date"))
    keys = ["company", "counterparty", "alias"]
    number = F.year("date") * 12 + F.month("date")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("date"))
    runs = dated.withColumn("run", number - place).groupBy(*keys, "run").agg(
        F.min("date").alias("first_month"), F.max("date").alias("last_month"), F.count("*").cast("int").alias("months_open"),
        F.min_by("difference", "date").alias("first_difference"), F.max_by("difference", "date").alias("last_difference"),
        F.max(F.abs("difference")).alias("largest_difference"))
    latest = dated.select(F.max("date")).scalar()
    groups = code_maps.where(F.col("dimension") == "公司").groupBy(unicode_trim(F.col("code")).alias("name")).agg(F.min("target").alias("group"))
    for side in ("company", "counterparty"):
        named = groups.withColumnsRenamed({"name": f"{side}_name", "group": f"{side}_group"})
        runs = runs.join(named, unicode_trim(F.col(side)) == F.col(f"{side}_name"), "left")
    return runs.select(*keys, "first_month", "last_month", "months_open", "first_difference", "last_difference", "largest_difference",
                       (F.col("last_month") == latest).alias("still_open"), "company_group", "counterparty_group")
