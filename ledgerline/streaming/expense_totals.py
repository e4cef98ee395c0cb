"""Running expense totals per unit and accounting month from the expense feed as a stream.

No watermark is set: a posting that arrives long after its month still
updates that month, and the state holds one row per (unit, month), which
grows with the calendar, not with the data.  Each micro-batch writes the
groups it changed to its own epoch folder of the sink, replacing that
folder on replay, so a restart from the checkpoint never double counts;
the current totals are the latest epoch's row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import config as C
from ledgerline.functions.periods import month_start

KEYS = ("unique_lvl", "month")


def expense_totals(stream: DataFrame) -> DataFrame:
    return stream.groupBy("unique_lvl", month_start("acct_period").alias("month")).agg(
        F.sum("exp_amt").cast(C.WIDE_MONEY).alias("exp_amt"), F.count(F.lit(1)).alias("n_rows"))


def _epoch_writer(sink: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(sink))
    return write


def start_expense_totals(stream: DataFrame, sink: str, checkpoint: str, *, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the totals query writing changed groups per epoch to ``sink``."""
    writer = (expense_totals(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_epoch_writer(sink)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Latest totals per (unit, month): the row from the newest epoch that updated the group."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy(*KEYS).agg(F.max_by(F.struct("exp_amt", "n_rows"), "epoch").alias("_latest"))
    return latest.select(*KEYS, F.col("_latest.exp_amt").alias("exp_amt"), F.col("_latest.n_rows").alias("n_rows"))
