"""Distributed row numbering over a total order.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Instead the frame is range-partitioned by the order (a parallel sort); each
row's position is its index inside its sorted partition plus the number of
rows in all earlier partitions.  The per-partition counts have one row per
partition, so that small table is what gets prefix-summed and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sequence_numbers(df: DataFrame, order: Sequence[Column], name: str, first: int = 0) -> DataFrame:
    """Add ``name``: the row's zero- or one-based position in ``order``.

    ``order`` must be a total order (ties broken down to unique keys) so the
    numbering is deterministic.  The sorted, id-tagged frame is checkpointed
    once so the count pass and the numbering pass see the same rows.
    """
    tagged = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged)
    tagged = tagged.withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local + F.lit(first)).cast("long"))
    return numbered.drop("_row_id", "_part", "_offset")
