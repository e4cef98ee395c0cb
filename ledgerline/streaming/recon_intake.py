"""Intercompany submissions cleansed as they arrive and appended by month to the staging table.

The file sink records committed files in its metadata log and the source
records processed files in the checkpoint, so each entry lands exactly once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.periods import month_start
from ledgerline.operators.recon import cleanse_entries

INTAKE_COLUMNS = ("id", "co_abbr", "cp_abbr", "major_cat", "prim_subj", "class", "content", "remarks",
                  "resp_person", "note_cat", "amt", "date", "month")


def cleansed_intake(stream: DataFrame) -> DataFrame:
    staged = cleanse_entries(stream, keep=["id"])
    return staged.withColumn("month", month_start("date")).select(*INTAKE_COLUMNS)


def start_recon_intake(stream: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    writer = (cleansed_intake(stream).writeStream.format("parquet").outputMode("append")
              .partitionBy("month").option("path", sink).option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def staged_intake(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of the staging table (files outside the sink's log are ignored)."""
    return spark.read.parquet(sink).select(*INTAKE_COLUMNS)
