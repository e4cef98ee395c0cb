"""Monitoring of the ledgers: late and restated postings, duplicates, coverage and exposure.

Every report is one or two aggregations over the facts with partial
(map-side) aggregation, so a hot unit or month reaches the shuffle as one
partial row per task.  Approximate reports use mergeable sketches
(HyperLogLog for distinct documents, a quantile summary for amounts).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.amounts import safe_ratio
from ledgerline.functions.periods import month_start
from ledgerline.operators.allocation import rules_of

LEDGER_AMOUNTS = {"revenue": C.REVENUE_AMOUNT, "expense": "exp_amt"}


def _wide_sum(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(C.WIDE_MONEY)


def late_postings(ledgers: dict[str, DataFrame], close_lag_days: int = 10) -> DataFrame:
    """Per ledger and month: rows, rows changed after the close window, and their amount.

    A row is late when ``last_modified`` falls after the end of its
    accounting month plus ``close_lag_days`` days.
    """
    parts = []
    for name, facts in ledgers.items():
        amount = F.col(LEDGER_AMOUNTS[name])
        month = month_start("acct_period")
        deadline = F.date_add(F.add_months(month, 1), close_lag_days).cast("timestamp_ntz")
        late = F.col("last_modified") > deadline
        parts.append(facts.groupBy(F.lit(name).alias("ledger"), month.alias("month")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(late, F.lit(1))).alias("n_late"),
            _wide_sum(F.when(late, amount)).alias("late_amount")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restated_months(ledgers: dict[str, DataFrame], as_of: dt.datetime | None = None) -> DataFrame:
    """Per ledger and month, rows changed after ``as_of`` (every row when None) and when."""
    parts = []
    for name, facts in ledgers.items():
        changed = facts if as_of is None else facts.where(F.col("last_modified") > F.lit(as_of).cast("timestamp_ntz"))
        parts.append(changed.groupBy(F.lit(name).alias("ledger"), month_start("acct_period").alias("month")).agg(
            F.count(F.lit(1)).alias("n_changed"),
            F.min("last_modified").alias("first_change"),
            F.max("last_modified").alias("last_change")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_postings(facts: DataFrame) -> DataFrame:
    """Rows occurring more than once with identical values in every column (nulls equal)."""
    return facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def unattributed_exposure(revenue: DataFrame, expense: DataFrame, org: DataFrame) -> DataFrame:
    """Per month and reason, revenue and expense that allocation cannot reach.

    Reasons, in order: a null unit, a unit marked unattributed, a unit
    unknown to the org table.
    """
    known = org.select(F.col("unique_lvl").alias("_known"))

    def reasons(facts: DataFrame, rev: Column, exp: Column) -> DataFrame:
        unit = F.col("unique_lvl")
        reason = (F.when(unit.isNull(), F.lit("null_unit"))
                  .when(unit.contains(C.UNATTRIBUTED_MARK), F.lit("unattributed"))
                  .when(F.col("_known").isNull(), F.lit("unknown_unit")))
        joined = facts.join(known, unit == F.col("_known"), "left")
        return joined.select(month_start("acct_period").alias("month"), reason.alias("reason"),
                             rev.cast(C.MONEY).alias("_rev"), exp.cast(C.MONEY).alias("_exp")) \
            .where(F.col("reason").isNotNull())

    rows = reasons(revenue, F.col(C.REVENUE_AMOUNT), F.lit(None)).unionByName(
        reasons(expense, F.lit(None), F.col("exp_amt")))
    return rows.groupBy("month", "reason").agg(
        _wide_sum(F.col("_rev")).alias("revenue"), _wide_sum(F.col("_exp")).alias("expense"),
        F.count(F.lit(1)).alias("n_rows"))


def document_rule_flags(rules: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Per document: it has rules of the classes, and whether any class's rates miss a total of 1."""
    totals = rules_of(rules, classes).groupBy("source_no", "class").agg(
        F.coalesce(F.sum("rate"), F.lit(0)).alias("_total"))
    return totals.groupBy("source_no").agg(F.max(F.col("_total") != 1).alias("_off"))


def rule_coverage(ledgers: dict[str, tuple[DataFrame, str, Sequence[str]]], rules: DataFrame) -> DataFrame:
    """Per ledger and month: documents, documents with rules, and ruled documents whose rates miss 1.

    ``ledgers`` maps a ledger name to (facts, period column, rule classes).
    """
    parts = []
    for name, (facts, period_col, classes) in ledgers.items():
        docs = facts.select("source_no", month_start(period_col).alias("month")).distinct()
        flags = document_rule_flags(rules, classes)
        joined = docs.join(flags, "source_no", "left")
        parts.append(joined.groupBy(F.lit(name).alias("ledger"), "month").agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.count(F.col("_off")).alias("n_ruled"),
            F.count(F.when(F.col("_off"), F.lit(1))).alias("n_off")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def receivable_ageing_by_line(allocated: DataFrame) -> DataFrame:
    """Allocated balance, overdue amount and ageing over a year per month and line, with the overdue share."""
    agg = allocated.groupBy("acct_period", "bus_line").agg(
        _wide_sum(F.col("ar_balance")).alias("ar_balance"),
        _wide_sum(F.col("ovd_amt")).alias("ovd_amt"),
        (_wide_sum(F.col("acct_age_1_2y")) + _wide_sum(F.col("acct_age_2_3y"))
         + _wide_sum(F.col("acct_age_3y_plus"))).cast(C.WIDE_MONEY).alias("aged_over_1y"))
    return agg.withColumn("overdue_share", safe_ratio(F.col("ovd_amt"), F.col("ar_balance")))


def expense_by_nature_line(allocated: DataFrame, items: DataFrame) -> DataFrame:
    """Allocated expense per month, business line and expense nature."""
    natures = items.select(F.col("encoding").alias("_code"), "exp_nature")
    joined = allocated.join(natures, F.col("exp_item_code") == F.col("_code"), "left")
    return joined.groupBy("acct_period", "bus_line", "exp_nature").agg(_wide_sum(F.col("exp_amt")).alias("exp_amt"))


def approx_document_counts(expense: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct documents per unit and month from HyperLogLog sketches.

    With 2^14 buckets the relative standard error is under 1%; small groups
    are counted from the sketch's exact coupon list.
    """
    sketches = expense.groupBy("unique_lvl", month_start("acct_period").alias("month")).agg(
        F.hll_sketch_agg("source_no", lg_config_k).alias("_sketch"))
    return sketches.select("unique_lvl", "month", F.hll_sketch_estimate("_sketch").alias("n_docs"))


def approx_expense_quantiles(expense: DataFrame, org: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of line amounts per business line of the posting unit.

    The rank error is at most 1/``accuracy`` of the group's rows.
    """
    lines = org.select(F.col("unique_lvl").alias("_unit"), "bus_line")
    rows = expense.where(F.col("exp_amt").isNotNull()).join(lines, F.col("unique_lvl") == F.col("_unit"))
    q = F.percentile_approx("exp_amt", [0.5, 0.95], accuracy)
    agg = rows.groupBy("bus_line").agg(q.alias("_q"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select("bus_line", F.col("_q")[0].cast(C.MONEY).alias("p50"),
                      F.col("_q")[1].cast(C.MONEY).alias("p95"), "n_rows")
