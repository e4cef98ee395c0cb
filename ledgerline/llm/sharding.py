"""Contiguous shards of nearly equal size, cut from a corpus in its own order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.order import ROWS_BEFORE, SIZE_BEFORE, TOTAL_SIZE, running_totals

SHARDS = 8


def balanced_shards(rows: DataFrame, size: Column, order_by: list[str], shards: int = SHARDS) -> DataFrame:
    """Deal ``rows`` into ``shards`` contiguous runs of ``order_by`` with nearly equal total ``size``.

    Adds ``size``, ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0 without gaps);
    columns of those names are replaced.  Rows are range-partitioned by the order, each partition is
    summed once, and the running totals of the partitions turn places within a partition into places
    in the whole corpus.  A row goes to the shard in which its middle byte falls, so a shard misses the
    mean by no more than one row's size.  Sizes must be positive.

    Ties of ``order_by`` are dealt in reading order.  An empty table gives an empty table; with fewer
    rows than shards, some shards stay empty.
    """
    added = ["size", "shard", "slot"]
    kept = [c for c in rows.columns if c not in added]
    placed = running_totals(rows.withColumn("size", size.cast("long")).select(*kept, "size"), "size", order_by).withColumn(
        "shard", F.expr(f"cast(({SIZE_BEFORE} * 2 + size) * {shards} div ({TOTAL_SIZE} * 2) as int)"))
    firsts = placed.groupBy("shard").agg(F.min(ROWS_BEFORE).alias("__first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .withColumn("slot", F.col(ROWS_BEFORE) - F.col("__first")).select(*kept, *added))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lands when the corpus is cut into eight shards of nearly equal bytes.

    One row per document: its size (UTF-8 bytes plus one for the separator; a null text has none of its
    own), the checksum of its text, its shard and its place there.  ``law`` says what is balanced.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", F.crc32(text).alias("text_crc32"), F.length(text).alias("__bytes"))
    return balanced_shards(documents, F.col("__bytes") + 1, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
