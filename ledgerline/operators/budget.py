"""Budgets: extract planning feeds, map every code strictly, and shape six budgets.

All feeds are rows of one planning table.  Each feed uses codes of some dimensions, and every code must have a
target.  All dimensions are looked up in one pass, which marks the codes it misses; the rows are saved while the
misses are counted, so nothing is computed twice.  With misses, the rows of the first failing dimension are exported
and the job stops before anything is published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.operators.transforms import recode
from ledgerline.session import scratch_path

PENDING_LINE = "待分摊业务线"  # plan line for amounts still to be spread; published as eliminations
DEFAULT_ASSET_TYPE = "默认成员"  # asset type of expense plan rows that leave it blank
VOLUME_ACCOUNT = "BA0116"  # the transaction-volume account kept from the volume feed
PROFIT_EXCLUDED_ACCOUNT = "ARPT0122"  # check figure left out of the profit budget
NEGATED_COST_ACCOUNTS = ("BA01050302", "BA01051404")  # income-plan accounts booked as negative cost
VOLUME_UNIT = 10000  # volume plans are in units of ten thousand
# Retired business-line names and the names they are published under.
RETIRED_LINES = {"能源硬件（禁用）": "能源硬件", "政府消费券（禁用）": "政府消费券"}
REVENUE_MARK = "收入"

#: Dimensions in the order in which misses are reported: name in the lookup table, and the plan column with the code.
DIMENSIONS = {
    "customer": ("客户", "cust_code"), "expense": ("费用", "expense_key"), "indicator": ("指标", "ind_code"),
    "org": ("组织", "org_code"), "product": ("产品", "prod_code"), "volume_product": ("流水产品", "prod_name"),
}
#: The dimensions whose codes each feed uses.
FEED_DIMENSIONS = {
    "expense": ("expense", "org"), "income": ("customer", "indicator", "org", "product"), "headcount": ("org",),
    "volume": ("volume_product",), "profit": ("indicator", "org"), "rates": (),
}


class UnmappedCodesError(ValueError):
    """A dimension lookup missed codes; the rows that hold them were exported before stopping."""

    def __init__(self, dimension: str, path: str):
        self.dimension = dimension
        self.path = path
        super().__init__(f"unmapped {dimension} codes; rows exported to {path}")


def plan_date(year: Column, period: Column) -> Column:
    """The 1st of the plan month from a year and a month label such as ``7月份``; null for anything else."""
    month = F.regexp_extract(period, r"^\s*(\d{1,2})\s*月份\s*$", 1)
    return F.try_to_date(F.concat_ws("-", year, F.nullif(month, F.lit("")), F.lit("1")), "y-M-d")


def extract_plan(plan_lines: DataFrame, year: str, source_version: str, feeds: Sequence[str] = tuple(FEED_DIMENSIONS)) -> DataFrame:
    """Planning rows of a year and source version with their date and expense key.

    The expense key is department attribute, asset type (blank is the default member) and account code.  The pending
    line becomes eliminations in expense, income and profit.  The volume feed keeps only its volume account, and the
    profit feed leaves out its check figure.
    """
    feed, blank = F.col("feed"), F.col("asset_type").isNull() | (F.col("asset_type") == "")
    rows = plan_lines.where(
        feed.isin(*feeds) & (F.col("year") == str(year)) & (F.col("version") == source_version)
        & ((feed != "volume") | F.col("subj_code").eqNullSafe(VOLUME_ACCOUNT))
        & ((feed != "profit") | ~F.col("ind_code").eqNullSafe(PROFIT_EXCLUDED_ACCOUNT)))
    key = F.concat("dept_attr", F.lit("-"), F.when(blank, F.lit(DEFAULT_ASSET_TYPE)).otherwise(F.col("asset_type")), F.lit("-"), "subj_code")
    return rows.withColumns({
        "date": plan_date(F.col("year"), F.col("period")), "expense_key": F.when(feed == "expense", key),
        "bus_line": F.when(feed.isin("expense", "income", "profit"), recode(F.col("bus_line"), {PENDING_LINE: C.ELIMINATION_LINE}))
        .otherwise(F.col("bus_line"))})


def map_codes(plan: DataFrame, code_maps: DataFrame) -> DataFrame:
    """``plan`` with one struct column for each dimension, and ``missed``, the dimensions whose code has no entry.

    An org must also have a target.  Dimensions that a feed does not use stay null.
    """
    out, missed = plan, []
    for name, (dimension, column) in DIMENSIONS.items():
        used = F.col("feed").isin(*[feed for feed, dimensions in FEED_DIMENSIONS.items() if name in dimensions])
        lookup = code_maps.where(F.col("dimension") == dimension).select(
            F.col("code").alias("_code"), F.struct("target", "class_1", "class_2").alias(name))
        out = out.join(lookup, used & (F.col(column) == F.col("_code")), "left").drop("_code")
        found = F.col(name)["target"] if name == "org" else F.col(name)
        missed.append(F.when(used & found.isNull(), F.lit(name)))
    return out.withColumn("missed", F.array_compact(F.array(*missed)))


def strict_mapping(plan: DataFrame, code_maps: DataFrame, reject_dir: str | None = None) -> DataFrame:
    """``map_codes``, saved; if codes are missed, the rows of the first failing dimension are exported and the job stops.

    Rows are exported as text with a header, in a folder named after the dimension under ``reject_dir`` (a new scratch
    folder if none is given).
    """
    spark, misses = plan.sparkSession, Observation()
    path = scratch_path(spark, "mapped-plan")
    map_codes(plan, code_maps).observe(
        misses, *[F.count_if(F.array_contains("missed", name)).alias(name) for name in DIMENSIONS]).write.parquet(path)
    mapped = spark.read.parquet(path)
    for name in DIMENSIONS:
        if misses.get[name]:
            rejected = f"{(reject_dir or scratch_path(spark, 'rejects')).rstrip('/')}/unmapped_{name}"
            rows = mapped.where(F.array_contains("missed", name)).select(*plan.columns)
            rows.write.mode("overwrite").option("header", True).csv(rejected)
            raise UnmappedCodesError(name, rejected)
    return mapped.drop("missed")


def _budget(mapped: DataFrame, feed: str, version: str, *columns: str | Column) -> DataFrame:
    return mapped.where(F.col("feed") == feed).select(*columns, F.lit(version).alias("version"))


def expense_budget(mapped: DataFrame, version: str) -> DataFrame:
    """Expense plan by unit, account (the first four characters of its name) and expense item."""
    return _budget(mapped, "expense", version, "org_code", F.col("org.target").alias("unique_lvl"), "bus_line",
                   F.substring("expense.target", 1, 4).alias("account_name"), F.col("expense.class_1").alias("item_code"),
                   "note", "date", F.col("amt").alias("amount"))


def income_budget(mapped: DataFrame, version: str) -> DataFrame:
    """Income plan by customer, indicator, unit and product; revenue or cost by the indicator's name.

    Two fixed accounts are negated and booked as cost.
    """
    negated = F.col("ind_code").isin(*NEGATED_COST_ACCOUNTS)
    revenue = ~negated & F.col("indicator.class_1").contains(REVENUE_MARK)
    return _budget(
        mapped, "income", version, "org_code", F.col("org.target").alias("unique_lvl"), "cust_code", F.col("customer.target").alias("cust_name"),
        F.col("customer.class_1").alias("cust_category"), F.col("customer.class_2").alias("region"), F.col("prod_code").alias("product_code"),
        F.col("product.target").alias("product_name"), F.col("ind_code").alias("indicator_code"), F.col("indicator.class_1").alias("indicator_name"),
        F.when(revenue, F.lit(C.ACC_REVENUE)).otherwise(F.lit(C.ACC_COST)).alias("account"), "bus_line", "date",
        F.when(negated, -F.col("amt")).otherwise(F.col("amt")).cast(C.MONEY).alias("amount"))


def headcount_budget(mapped: DataFrame, version: str) -> DataFrame:
    """People at month end by unit, department and line."""
    return _budget(mapped, "headcount", version, "org_code", F.col("org.target").alias("unique_lvl"), "dept_name", "bus_line", "date",
                   F.col("amt").alias("heads"))


def volume_budget(mapped: DataFrame, version: str) -> DataFrame:
    """Transaction volume by org and product code, converted from units of ten thousand."""
    return _budget(mapped, "volume", version, "org_name", F.col("prod_name").alias("product_name"),
                   F.col("volume_product.target").alias("product_code"), "date", (F.col("amt") * VOLUME_UNIT).cast(C.MONEY).alias("amount"))


def profit_budget(mapped: DataFrame, version: str) -> DataFrame:
    """Profit plan by unit, line and account or indicator."""
    return _budget(mapped, "profit", version, "org_code", F.col("org.target").alias("unique_lvl"), "bus_line",
                   F.col("indicator.target").alias("account"), "date", F.col("amt").alias("amount"))


def rate_budget(mapped: DataFrame, version: str) -> DataFrame:
    """Yearly rates by indicator and line; missing rates stay null."""
    return _budget(mapped, "rates", version, F.col("ind_code").alias("indicator"), "bus_line", F.col("amt").cast(C.RATIO).alias("amt"))


#: How each feed becomes a budget.
BUDGETS = {"expense": expense_budget, "income": income_budget, "headcount": headcount_budget, "volume": volume_budget,
           "profit": profit_budget, "rates": rate_budget}


def recode_retired_lines(df: DataFrame) -> DataFrame:
    if "bus_line" not in df.columns:
        return df
    return df.withColumn("bus_line", recode(F.col("bus_line"), RETIRED_LINES))


def splice_midyear(plan: DataFrame, actuals: DataFrame, first_plan_month) -> DataFrame:
    """Actual rows of the plan year before ``first_plan_month`` and plan rows from it on, on the plan's columns.

    Actual columns the plan lacks are dropped and plan columns the actuals
    lack are null.
    """
    start = F.lit(first_plan_month).cast("date")
    planned = plan.where(F.col("date") >= start)
    actual = actuals.where((F.col("date") >= F.trunc(start, "year")) & (F.col("date") < start))
    for name, dtype in plan.dtypes:
        if name not in actual.columns:
            actual = actual.withColumn(name, F.lit(None).cast(dtype))
    return planned.unionByName(actual.select(*[F.col(n).cast(t).alias(n) for n, t in plan.dtypes]))
