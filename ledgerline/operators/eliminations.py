"""Monthly eliminations from year-to-date cumulative balances.

Cumulative values are first summed per series and date (partial
aggregation keeps a hot series from reaching the shuffle row by row); the
monthly amount is the difference to the previous observation, taken with
``lag`` over each series.  Windows only see the aggregated rows, at most one
per series and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.periods import add_months, in_months
from ledgerline.functions.ranking import sequence_numbers
from ledgerline.operators.transforms import account_scope

IN_YEAR_COLUMNS = ("unique_lvl", "prim_subj", "date", "year", "bus_line", "category", "rate", "mo_amt", "row_id")


def _series_values(elim: DataFrame) -> DataFrame:
    return elim.groupBy("unique_lvl", "subj_name", "date").agg(
        F.coalesce(F.sum("offset_num"), F.lit(0)).cast(C.MONEY).alias("_value"))


def eliminations_in_year(elim: DataFrame, months=None, with_row_ids: bool = True) -> DataFrame:
    """Monthly amounts within each year for the selected months, tagged as eliminations.

    January keeps its value; a later observation subtracts the previous one
    of the same year.  A year's first observation after January has nothing
    to subtract from and gives no row.  Subtotal accounts and zero amounts
    are dropped.  Only dates from January of the first selected year up to
    the last selected month can matter, so the scan is pruned to them.
    """
    elim = account_scope(elim, "eliminations", "subj_name")
    source = elim
    if months is not None and months:
        first = min(months)
        after = add_months(max(months), 1)
        source = elim.where((F.col("date") >= F.lit(dt.date(first.year, 1, 1))) & (F.col("date") < F.lit(after)))
    values = _series_values(source)
    w = Window.partitionBy("unique_lvl", "subj_name", F.year("date")).orderBy("date")
    change = F.when(F.month("date") == 1, F.col("_value")).otherwise(F.col("_value") - F.lag("_value").over(w))
    monthly = values.withColumn("mo_amt", change.cast(C.MONEY))
    kept = monthly.where(in_months("date", months) & (F.col("mo_amt") != 0))
    out = kept.select(
        "unique_lvl", F.col("subj_name").alias("prim_subj"), "date", F.year("date").alias("year"),
        F.lit(C.ELIMINATION_LINE).alias("bus_line"), F.lit(C.ELIMINATION_LINE).alias("category"),
        F.lit(1).cast(C.RATIO).alias("rate"), "mo_amt")
    if not with_row_ids:
        return out
    numbered = sequence_numbers(out, [F.col("unique_lvl"), F.col("prim_subj"), F.col("date")], "_pos")
    return numbered.withColumn("row_id", F.concat(F.lit("O"), F.col("_pos").cast("string"))) \
        .select(*IN_YEAR_COLUMNS)


def eliminations_history(elim: DataFrame) -> DataFrame:
    """Monthly amounts over all history: January and first observations keep their value.

    A series whose January is missing subtracts the previous year's last
    value.  Zero results are kept.
    """
    values = _series_values(elim)
    w = Window.partitionBy("subj_name", "unique_lvl").orderBy("date")
    prev = F.lag("_value").over(w)
    monthly = F.when((F.month("date") == 1) | prev.isNull(), F.col("_value")).otherwise(F.col("_value") - prev)
    return values.select("subj_name", "unique_lvl", "date", monthly.cast(C.MONEY).alias("offset_num"))
