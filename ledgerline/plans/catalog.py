"""Loading the finance workbooks into their catalog tables."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.periods import resolve_months
from ledgerline.operators import catalog as K
from ledgerline.session import scratch_path
from ledgerline.sources import sinks
from ledgerline.sources.tables import Warehouse
from ledgerline.sources.workbooks import load_failures, read_workbooks, sheet_rows

REPORT_SCHEMA = "table string, mode string, status string, loaded array<date>, skipped array<date>, reason string"


def catalog_import_rows(spark: SparkSession, root: str, start_month=None, end_month=None) -> DataFrame:
    """Every imported cell of the collected worksheet rows, typed, with the month of its row."""
    w = Warehouse(spark, root)
    return K.imported_cells(K.placed_rows(w.workbook_rows, w.code_maps), resolve_months(start_month, end_month))


def load_catalog(rows: DataFrame, code_maps: DataFrame, target: str, months: Sequence | None = None,
                 replace_existing: bool = False, parallelism: int = 4) -> DataFrame:
    """Load worksheet rows into one typed table per catalog table, and report each table.

    ``rows`` have ``row_id``, ``workbook``, ``sheet``, ``headers`` and ``cells``.  They are placed and typed once and
    staged by sheet, so each table reads the rows of its own sheets only.  Tables with a period are loaded by month (default: every month the rows hold) and keep
    the months already there unless ``replace_existing``; the others are replaced whole, but never by nothing.
    ``_problems`` counts what was left out and ``_undated`` holds the rows without a readable period.
    """
    spark, out = rows.sparkSession, target.rstrip("/")
    staged = scratch_path(spark, "workbook-cells")
    K.placed_rows(rows, code_maps).withColumn("part", K.sheet_part("sheet")).write.partitionBy("part").parquet(staged)
    placed = spark.read.parquet(staged)
    K.import_problems(placed).write.mode("overwrite").parquet(f"{out}/_problems")
    K.undated_rows(placed.drop("part")).write.mode("overwrite").parquet(f"{out}/_undated")
    tables: dict[str, dict[str, str]] = {}
    parts: dict[str, set[int]] = {}
    dated = set()
    for row in K.header_columns(code_maps).withColumn("part", K.sheet_part("sheet_name")).orderBy("table", "sheet_name", "column").collect():
        tables.setdefault(row["table"], {}).setdefault(row["column"], row["kind"])
        parts.setdefault(row["table"], set()).add(row["part"])
        if row["dated"]:
            dated.add(row["table"])
    wanted = months if months is not None else [
        row.month for row in placed.select("month").distinct().collect() if row.month is not None]

    def load(table: str) -> tuple:
        batch, path = K.typed_table(placed.where(F.col("part").isin(parts[table])), table, tables[table]), f"{out}/{table}"
        if table not in dated:
            wrote = sinks.full_refresh(batch.drop("import_month"), path)
            return table, "full", "updated" if wrote else "skipped", [], [], "" if wrote else "empty batch"
        report = sinks.guarded_load(batch, path, wanted, replace_existing=replace_existing, month_col="import_month", table=table)
        return table, "period", "updated" if report.updated else "skipped", report.loaded, report.skipped, report.reason

    # Tables are independent of one another: their loads run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return spark.createDataFrame(list(pool.map(load, sorted(tables))), REPORT_SCHEMA)


def catalog_import(spark: SparkSession, folder: str, code_maps: DataFrame, target: str, months: Sequence | None = None,
                   replace_existing: bool = False) -> DataFrame:
    """Load a folder of finance workbooks into the catalog tables.

    The report has one row per catalog table, one per sheet that feeds none, and one per workbook or sheet that
    could not be read.
    """
    path = scratch_path(spark, "workbooks-read")
    read_workbooks(spark, folder).write.parquet(path)
    records = spark.read.parquet(path)
    report = load_catalog(sheet_rows(records), code_maps, target, months, replace_existing)
    ignored = spark.read.parquet(f"{target.rstrip('/')}/_problems").where("problem = 'unmapped sheet'").select(
        F.col("sheet").alias("table"), F.lit("none").alias("mode"), F.lit("ignored").alias("status"), F.lit("sheet feeds no catalog table").alias("reason"))
    failures = load_failures(records).select(
        F.col("file").alias("table"), F.lit("workbook").alias("mode"), F.lit("failed").alias("status"),
        F.concat_ws(": ", F.coalesce(F.col("sheet"), F.lit("")), F.col("error")).alias("reason"))
    return report.unionByName(ignored, allowMissingColumns=True).unionByName(failures, allowMissingColumns=True)
