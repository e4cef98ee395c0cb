"""Publishing job outputs as month-partitioned tables under a target folder."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.periods import in_months, month_start
from ledgerline.sources.sinks import path_exists, replace_period


def publish_months(df: DataFrame, path: str, date_col: str, months) -> list:
    """Replace ``months`` of the table at ``path`` with ``df``'s rows (months derived from ``date_col``).

    With ``months`` of None, every month the frame holds is replaced.
    """
    return replace_period(df.withColumn("month", month_start(date_col)), path, months)


def published_months(like: DataFrame, path: str, date_col: str, months) -> DataFrame:
    """The rows of ``months`` in the table at ``path``, with the columns of the frame that was published there."""
    saved = like.sparkSession.read.schema(like.withColumn("month", month_start(date_col)).schema).parquet(path)
    return saved.where(in_months("month", months)).select(*like.columns)


def publish_statements(company: DataFrame, line: DataFrame, target: str, months) -> None:
    """Replace ``months`` in both statement tables, written as two concurrent jobs."""
    root = target.rstrip("/")
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(publish_months, company, f"{root}/company_profit", "period", months),
                pool.submit(publish_months, line, f"{root}/business_line_profit", "period", months)]
        for future in done:
            future.result()


class RecordedSteps:
    """Steps of one job run, recorded in a folder, so that a stopped run goes on where it ended."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table of a step, written once and then read back."""
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def once(self, name: str, work: Callable[[], object]) -> None:
        """Do the work of a step unless an earlier start of this run finished it."""
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            work()
            self.spark.range(1).write.mode("overwrite").parquet(path)
