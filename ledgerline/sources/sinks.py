"""Period-safe table writes.

Tables are Parquet datasets partitioned by a month column (the 1st of the
month).  Replacing a set of months is a dynamic partition overwrite, so
months outside the batch are never touched and a rerun of the same batch
gives the same table.  A requested month that the batch leaves empty is
cleared with a static ``INSERT OVERWRITE ... PARTITION`` of no rows, which
Spark executes as a partition replacement; the write goes through a
catalog table registered over the dataset's location for the duration of
the call.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.periods import parse_month


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


@contextmanager
def open_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Let each task of a partitioned write keep up to ``count`` partitions open, instead of sorting its rows first.

    A sort holds all rows of a task unpacked, and spills what does not fit.  Open files hold them encoded and compressed.
    A task that meets more partitions sorts the rest of its rows.  Spark begins to sort when its limit is reached, not when it
    is passed, so the limit is one more than ``count``.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), count + 1)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str) -> None:
    (df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _clear_partitions(spark: SparkSession, path: str, schema_df: DataFrame, month_col: str,
                      months: Sequence[dt.date]) -> None:
    """Replace each given month partition with no rows."""
    if not months:
        return
    name = f"ledgerline_target_{uuid.uuid4().hex[:10]}"
    empty = f"{name}_empty"
    data_cols = [c for c in schema_df.columns if c != month_col]
    spark.catalog.createTable(name, path=path, source="parquet")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        schema_df.select(*data_cols).limit(0).createOrReplaceTempView(empty)
        cols = ", ".join(f"`{c}`" for c in data_cols)
        for month in months:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{month_col}` = '{month.isoformat()}') "
                      f"SELECT {cols} FROM {empty}")
    finally:
        spark.catalog.dropTempView(empty)
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_period(batch: DataFrame, path: str, months: Sequence | None, month_col: str = "month") -> list[dt.date]:
    """Replace the requested months of a month-partitioned table with ``batch``.

    Batch rows outside the requested months are not written.  Months the
    batch leaves empty end with no rows; all other months are untouched.
    The table is created when absent.  With ``months`` of None, every month of
    the batch is replaced.  The batch is computed once: the write itself
    counts the rows of each requested month.  Returns the months that were cleared.
    """
    spark = batch.sparkSession
    requested = sorted({parse_month(m) for m in months or ()})
    scoped = batch if months is None else batch.where(F.col(month_col).isin(*requested))
    exists = path_exists(spark, path)
    rows = Observation()
    _write_partitioned(
        scoped.observe(rows, F.count(F.lit(1)).alias("all"),
                       *[F.count_if(F.col(month_col) == F.lit(m)).alias(m.isoformat()) for m in requested]),
        path, [month_col], "overwrite" if exists else "errorifexists")
    present = {m for m in requested if rows.get[m.isoformat()]}
    if requested and not exists and not present:
        # A partitioned write without rows leaves no file; one empty partition keeps the schema readable.
        batch.drop(month_col).limit(0).write.parquet(f"{path.rstrip('/')}/{month_col}={requested[0].isoformat()}")
    emptied = [m for m in requested if m not in present]
    if exists:
        _clear_partitions(spark, path, batch, month_col, emptied)
    return emptied


@dataclass
class LoadReport:
    """Outcome of a guarded period load."""

    table: str
    loaded: list = field(default_factory=list)
    skipped: list = field(default_factory=list)
    reason: str = ""

    @property
    def updated(self) -> bool:
        return bool(self.loaded)


def loaded_months(spark: SparkSession, path: str, month_col: str = "month") -> set:
    """Months that a partitioned table holds, from the names of its partition folders."""
    if not path_exists(spark, path):
        return set()
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [entry.getPath().getName() for entry in found]
    values = [name.removeprefix(f"{month_col}=") for name in names if name.startswith(f"{month_col}=")]
    return {dt.date.fromisoformat(value) for value in values if value != "__HIVE_DEFAULT_PARTITION__"}


def guarded_load(batch: DataFrame, path: str, months: Sequence, *, replace_existing: bool,
                 month_col: str = "month", table: str = "") -> LoadReport:
    """Load the batch's rows of the requested months, never erasing history.

    Nothing is written when the batch has no row in the requested months.
    With ``replace_existing`` false, months already in the target are
    skipped; otherwise they are replaced.  Only months present in the batch
    are written, so an empty month keeps its earlier contents.  The batch is
    computed once: the write counts the rows of each month as they pass.
    """
    spark = batch.sparkSession
    report = LoadReport(table=table or path)
    requested = sorted({parse_month(m) for m in months})
    exists = path_exists(spark, path)
    scoped = batch.where(F.col(month_col).isin(*requested))
    if not requested or not exists and scoped.isEmpty():
        report.skipped, report.reason = requested, "no rows in the requested months"
        return report
    kept = set() if replace_existing else loaded_months(spark, path, month_col)
    wanted = [month for month in requested if month not in kept]
    if not wanted:
        report.skipped, report.reason = requested, "every month is already loaded"
        return report
    rows = Observation()
    _write_partitioned(
        scoped.where(F.col(month_col).isin(*wanted)).observe(
            rows, F.count(F.lit(1)).alias("all"), *[F.count_if(F.col(month_col) == F.lit(m)).alias(m.isoformat()) for m in wanted]),
        path, [month_col], "overwrite" if exists else "append")
    report.loaded = [month for month in wanted if rows.get[month.isoformat()]]
    report.skipped = [month for month in requested if month not in report.loaded]
    if not report.loaded:
        report.reason = "no rows in the requested months" if len(wanted) == len(requested) else "no rows in the months not yet loaded"
    return report


def full_refresh(batch: DataFrame, path: str) -> bool:
    """Replace the whole table with ``batch``; an empty batch writes nothing. Returns whether it wrote."""
    if batch.isEmpty():
        return False
    batch.write.mode("overwrite").parquet(path)
    return True


def switch_table(batch: DataFrame, table: str, folder: str) -> None:
    """Replace a whole catalog table: write ``batch`` to a new place under ``folder``, then point the table there.

    Until the last step readers see the old rows, also if the run is stopped midway.  Earlier versions stay in the
    folder for readers that have begun with them.
    """
    spark, path = batch.sparkSession, f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    batch.write.parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet")


def append_rows(batch: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Append the batch to the table without touching its rows."""
    writer = batch.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def replace_version(batch: DataFrame, path: str, keys: Sequence[str] = ("report_date", "version")) -> None:
    """Replace the batches (partitions) keyed by ``keys`` that ``batch`` holds; others stay."""
    exists = path_exists(batch.sparkSession, path)
    _write_partitioned(batch, path, list(keys), "overwrite" if exists else "errorifexists")
