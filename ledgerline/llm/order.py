"""Places and running totals in a global order, without one task that sees every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved

#: Columns that ``running_totals`` adds: size and rows before a row, and the size of all rows.
SIZE_BEFORE, ROWS_BEFORE, TOTAL_SIZE = "__size_before", "__rows_before", "__total_size"


def running_totals(rows: DataFrame, size: str, order_by: list[str]) -> DataFrame:
    """``rows`` with the total of ``size`` and the number of rows before each one in ``order_by``.

    Rows are range-partitioned by the order; each partition is summed once, and the running totals of
    the partitions (a few bytes for each) shift the totals counted within them.  Ties are placed in
    reading order.
    """
    tie, part = "__read_order", "__part"
    ranged = saved(
        rows.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(*order_by, tie)
        .withColumn(part, F.spark_partition_id()), "ordered")
    totals = ranged.groupBy(part).agg(F.sum(size).alias("__sum"), F.count("*").alias("__rows"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        part,
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__sum_before_part"),
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__rows_before_part"),
        F.sum("__sum").over(Window.partitionBy()).alias(TOTAL_SIZE))
    within = Window.partitionBy(part).orderBy(*order_by, tie).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumns({SIZE_BEFORE: F.coalesce(F.sum(size).over(within), F.lit(0)),
                            ROWS_BEFORE: F.count("*").over(within)})
        .join(F.broadcast(starts), part)
        .withColumn(SIZE_BEFORE, F.col(SIZE_BEFORE) + F.col("__sum_before_part"))
        .withColumn(ROWS_BEFORE, F.col(ROWS_BEFORE) + F.col("__rows_before_part"))
        .select(*rows.columns, SIZE_BEFORE, ROWS_BEFORE, TOTAL_SIZE))
