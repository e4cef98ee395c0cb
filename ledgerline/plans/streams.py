"""Streaming jobs run to completion over a warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table, table_location
from ledgerline.streaming import expense_totals as ET
from ledgerline.streaming import recon_intake as RI
from ledgerline.streaming.sources import parquet_stream


def streaming_expense_totals(spark: SparkSession, root: str, target: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Expense totals per unit and month, maintained by a stream over the expense feed."""
    base = (target or scratch_path(spark, "expense-totals")).rstrip("/")
    path = table_location(root, "expense_docs")
    stream = parquet_stream(spark, path, read_table(spark, root, "expense_docs").schema, max_files_per_trigger)
    query = ET.start_expense_totals(stream, f"{base}/totals", f"{base}/checkpoint")
    query.awaitTermination()
    return ET.current_totals(spark, f"{base}/totals")


def streaming_recon_intake(spark: SparkSession, root: str, target: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Intercompany entries cleansed by a stream and appended by month to a staging table."""
    base = (target or scratch_path(spark, "recon-intake")).rstrip("/")
    path = table_location(root, "ic_entries")
    stream = parquet_stream(spark, path, read_table(spark, root, "ic_entries").schema, max_files_per_trigger)
    query = RI.start_recon_intake(stream, f"{base}/staging", f"{base}/checkpoint")
    query.awaitTermination()
    return RI.staged_intake(spark, f"{base}/staging")
