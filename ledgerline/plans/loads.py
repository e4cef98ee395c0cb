"""Table loads: month-partitioned fact loads, full refreshes and appends.

Targets are folders of Parquet data.  Without an explicit target a job
writes to a new folder under the session's checkpoint root, which on a
cluster is shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.periods import in_months, month_start, resolve_months
from ledgerline.session import scratch_path
from ledgerline.sources import sinks
from ledgerline.sources.tables import Warehouse

FACT_LOAD_COLUMNS = ("source_no", "fin_con", "fin_ind", "unique_lvl", "prim_subj", "exp_item_code", "acct_period",
                     "date", "year", "exp_amt", "month")


def month_batch(feed: DataFrame, period_col: str = "acct_period") -> DataFrame:
    """The feed with ``year`` taken from the period and a ``month`` partition column (the 1st)."""
    return feed.withColumn("year", F.year(period_col)).withColumn("month", month_start(period_col))


def load_fact_months(feed: DataFrame, target: str, months, *, replace_existing: bool,
                     period_col: str = "acct_period", table: str = "") -> sinks.LoadReport:
    """Load the feed's rows of the requested months into a month-partitioned fact table.

    An empty batch never clears history; months already loaded are skipped
    unless ``replace_existing``.  With ``months`` of None every month the
    feed holds is requested.
    """
    batch = month_batch(feed, period_col).where(in_months(period_col, months))
    if months is None:
        months = [r[0] for r in batch.select("month").distinct().collect()]
    return sinks.guarded_load(batch, target, months, replace_existing=replace_existing, table=table)


def fact_month_load(spark: SparkSession, root: str, start_month=None, end_month=None,
                    replace_existing: bool = False, target: str | None = None) -> DataFrame:
    """Load the expense feed by month into a partitioned fact table and return the table.

    Without a target the load goes to a new, empty table.
    """
    path = target or scratch_path(spark, "fact-expense")
    feed = Warehouse(spark, root).expense_docs
    report = load_fact_months(feed, path, resolve_months(start_month, end_month),
                              replace_existing=replace_existing, table="expense")
    if not report.loaded and not sinks.path_exists(spark, path):
        return month_batch(feed).limit(0).select(*FACT_LOAD_COLUMNS)
    return spark.read.parquet(path).select(*FACT_LOAD_COLUMNS)


def full_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace a table with the org-unit batch (an empty batch writes nothing) and return it."""
    path = target or scratch_path(spark, "org-units")
    batch = Warehouse(spark, root).org_units
    sinks.full_refresh(batch, path)
    return spark.read.parquet(path)
