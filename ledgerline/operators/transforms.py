"""Row filters, recodes and column shaping shared by the ledgers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from ledgerline import config as C


def account_scope(df: DataFrame, reader: str, account_col: str = "prim_subj") -> DataFrame:
    """Drop the accounts a reader gets elsewhere or derives later (exact text match)."""
    try:
        excluded = C.ACCOUNT_EXCLUSIONS[reader]
    except KeyError as exc:
        raise ValueError(f"unknown reader {reader!r}; one of {sorted(C.ACCOUNT_EXCLUSIONS)}") from exc
    return df.where(~F.col(account_col).isin(*excluded))


def nonzero_amounts(df: DataFrame, amount_col: str) -> DataFrame:
    """Rows whose amount is present and not zero."""
    return df.where(F.col(amount_col).isNotNull() & (F.col(amount_col) != 0))


def recode(col: Column, mapping: Mapping[str, str]) -> Column:
    """Whole-value recode; values not in the mapping, null included, stay as they are."""
    out = col
    for old, new in mapping.items():
        out = F.when(col == F.lit(old), F.lit(new)).otherwise(out)
    return out


def recode_deferred_unit(col: Column) -> Column:
    """The deferred-items unit is booked to the head-office common unit."""
    return recode(col, {C.DEFERRED_ITEMS_UNIT: C.HEAD_OFFICE_UNIT})


def conform_columns(df: DataFrame, rename: Mapping[str, str],
                    required: Sequence[tuple[str, DataType]] | Sequence[str]) -> DataFrame:
    """Rename by dictionary, add missing required columns as typed nulls, order the columns.

    Required columns come first in the given order; every other column
    follows in input order.  Unknown names pass through unchanged.
    """
    renamed = df.withColumnsRenamed(dict(rename)) if rename else df
    spec = [(r, StringType()) if isinstance(r, str) else r for r in required]
    names = [n for n, _ in spec]
    select = [F.col(n) if n in renamed.columns else F.lit(None).cast(t).alias(n) for n, t in spec]
    select += [F.col(c) for c in renamed.columns if c not in names]
    return renamed.select(*select)


LEDGER_COLUMNS = ("source_no", "fin_con", "fin_ind", "unique_lvl", "sec_dist_lvl", "bus_line", "category",
                  "prim_subj", "date", "year", "mo_amt", "rate")


def ledger_shape(expense: DataFrame) -> DataFrame:
    """Allocated expense in the business-line P&L ledger's columns.

    ``acct_period`` becomes ``date`` (the posting date is dropped) and
    ``exp_amt`` becomes ``mo_amt``; the allocated unit is kept as
    ``sec_dist_lvl`` while ``unique_lvl`` takes the posting unit.
    """
    source = expense.drop("date") if "date" in expense.columns else expense
    return source.select(
        "source_no", "fin_con", "fin_ind",
        F.col("source_lvl").alias("unique_lvl"),
        F.col("unique_lvl").alias("sec_dist_lvl"),
        "bus_line", "category", "prim_subj",
        F.col("acct_period").alias("date"),
        "year",
        F.col("exp_amt").cast(C.MONEY).alias("mo_amt"),
        "rate",
    )
