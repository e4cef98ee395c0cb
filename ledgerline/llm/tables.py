"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import scratch_path

#: Rows handed to a Python worker at once.  Rows hold whole texts, so batches are kept small.
BATCH_ROWS = 1000
#: Spark's setting that removes the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to the shared scratch folder and read back, which cuts its lineage.

    Python workers get rows in batches of ``BATCH_ROWS`` from then on.
    Later steps read the same rows even if executors are lost, and each of them reads only the
    columns it needs.  The shuffle files of the step are removed at once, since nothing reads them again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
