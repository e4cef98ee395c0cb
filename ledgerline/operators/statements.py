"""Profit statements: long ledgers and their gross, operating and net profit.

A statement is the ledger's per-account sums plus three indicator rows per
group.  The ledger is aggregated once, to one row per group and account;
the indicators weight those account totals by the account's sign, looked
up in a literal map, and sum them per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.periods import in_months, month_start
from ledgerline.operators.allocation import unpivot_revenue
from ledgerline.operators.eliminations import eliminations_history
from ledgerline.operators.transforms import account_scope, nonzero_amounts, recode_deferred_unit

COMPANY_KEYS = ("fin_con", "fin_ind", "unique_lvl", "period")
LINE_KEYS = ("bus_line", "fin_con", "fin_ind", "unique_lvl", "period")
LEDGER_COLUMNS = ("fin_con", "fin_ind", "unique_lvl", "prim_subj", "period", "class", "amt")


def _sign_map(position: int) -> Column:
    pairs = []
    for account, signs in C.ACCOUNT_SIGNS.items():
        pairs += [F.lit(account), F.lit(signs[position])]
    return F.create_map(*pairs)


def _signed(amount: Column, account: Column, position: int) -> Column:
    sign = F.coalesce(F.try_element_at(_sign_map(position), account), F.lit(0))
    return amount * sign


def company_ledger(revenue: DataFrame, expense: DataFrame, pnl: DataFrame, elim: DataFrame,
                   months=None) -> DataFrame:
    """Unallocated revenue, cost, expense, other P&L and monthly eliminations as one long ledger.

    All units are kept, unattributed and null ones included; rows with a
    null or zero amount are dropped.
    """
    rev = unpivot_revenue(revenue.where(in_months("acct_period", months))).select(
        "fin_con", "fin_ind", "unique_lvl", "prim_subj", month_start("acct_period").alias("period"),
        F.lit(C.LEDGER_REVENUE).alias("class"), F.col("mo_amt").alias("amt"))
    exp = expense.where(in_months("acct_period", months)).select(
        "fin_con", "fin_ind", "unique_lvl", "prim_subj", month_start("acct_period").alias("period"),
        F.lit(C.LEDGER_EXPENSE).alias("class"), F.col("exp_amt").cast(C.MONEY).alias("amt"))
    other = account_scope(pnl.where(in_months("date", months)), "company").select(
        "fin_con", "fin_ind", "unique_lvl", "prim_subj", month_start("date").alias("period"),
        F.lit(C.LEDGER_OTHER).alias("class"), F.col("mo_amt").cast(C.MONEY).alias("amt"))
    offsets = eliminations_history(elim).where(in_months("date", months)).select(
        F.lit(None).cast("string").alias("fin_con"), F.lit(None).cast("string").alias("fin_ind"),
        "unique_lvl", F.col("subj_name").alias("prim_subj"), month_start("date").alias("period"),
        F.lit(C.LEDGER_ELIMINATION).alias("class"), F.col("offset_num").alias("amt"))
    ledger = rev.unionByName(exp).unionByName(other).unionByName(offsets)
    return nonzero_amounts(ledger, "amt")


def profit_statement(ledger: DataFrame, keys: Sequence[str], amount_col: str = "amt",
                     account_col: str = "prim_subj") -> DataFrame:
    """Per-account sums (kind 'detail') plus the three profit indicators (kind 'indicator').

    Null group keys form groups of their own.  An account missing from a
    group counts 0, and indicator rows are kept when they are zero.  The
    ledger is reduced to one row per group and account first (partial
    aggregation before the shuffle); the indicators are signed sums of
    those account totals, so the ledger's rows are aggregated once.
    """
    account = F.col(account_col)
    accounts = ledger.groupBy(*keys, account_col).agg(F.sum(amount_col).alias("_sum"))
    detail = accounts.select(
        *keys, account, F.lit("detail").alias("kind"), F.coalesce(F.col("_sum"), F.lit(0)).cast(C.MONEY).alias("amt"))

    def indicator(name: str, position: int) -> Column:
        total = F.coalesce(F.sum(_signed(F.col("_sum"), account, position)), F.lit(0)).cast(C.MONEY)
        return F.struct(F.lit(name).alias("_acc"), total.alias("_amt"))

    legs = accounts.groupBy(*keys).agg(F.array(
        indicator(C.IND_GROSS, 0), indicator(C.IND_OPERATING, 1), indicator(C.IND_NET, 2)).alias("_legs"))
    indicators = legs.select(*keys, F.inline("_legs")).select(
        *keys, F.col("_acc").alias(account_col), F.lit("indicator").alias("kind"), F.col("_amt").alias("amt"))
    return detail.unionByName(indicators)


def company_profit(ledger: DataFrame) -> DataFrame:
    """The company statement per entity, unit and month."""
    return profit_statement(ledger, COMPANY_KEYS).select(*COMPANY_KEYS, "prim_subj", "kind", "amt")


BUSINESS_LEDGER_COLUMNS = ("source_no", "fin_con", "fin_ind", "unique_lvl", "sec_dist_lvl", "bus_line",
                           "category", "prim_subj", "date", "year", "mo_amt", "rate", "ledger")


def saved_ledger_rows(rows: DataFrame, ledger: str) -> DataFrame:
    """Allocated rows in the stored business-line ledger layout.

    The allocated unit is kept as ``sec_dist_lvl``, where the deferred-items
    unit becomes head office, and ``unique_lvl`` takes the row's posting unit
    (``source_lvl``) as it is.  ``ledger`` tags the row's origin.
    """
    cols = set(rows.columns)

    def pick(name: str, dtype: str = "string") -> Column:
        return F.col(name) if name in cols else F.lit(None).cast(dtype)

    return rows.select(
        pick("source_no").alias("source_no"), pick("fin_con").alias("fin_con"), pick("fin_ind").alias("fin_ind"),
        pick("source_lvl").alias("unique_lvl"),
        recode_deferred_unit(pick("unique_lvl")).alias("sec_dist_lvl"),
        pick("bus_line").alias("bus_line"), pick("category").alias("category"),
        pick("prim_subj").alias("prim_subj"), F.col("date"),
        pick("year", "int").cast("int").alias("year"),
        F.col("mo_amt").cast(C.MONEY).alias("mo_amt"), pick("rate", "decimal(13,10)").cast(C.RATIO).alias("rate"),
        F.lit(ledger).alias("ledger"),
    ).where(F.col("mo_amt").isNotNull())


def business_line_ledger(revenue_lines: DataFrame, expense: DataFrame, other: DataFrame,
                         in_year_eliminations: DataFrame) -> DataFrame:
    """Pre-spread revenue, post-spread expense, other P&L and in-year eliminations in one ledger.

    Revenue enters before the pool spread: its pool rows reach business
    lines through the journals instead.
    """
    rev = saved_ledger_rows(revenue_lines.withColumnRenamed("acct_period", "date"), C.LEDGER_REVENUE)
    exp = saved_ledger_rows(
        expense.drop("date").withColumnRenamed("acct_period", "date").withColumnRenamed("exp_amt", "mo_amt"),
        C.LEDGER_EXPENSE)
    oth = saved_ledger_rows(other, C.LEDGER_OTHER)
    elim = saved_ledger_rows(in_year_eliminations.withColumn("source_lvl", F.col("unique_lvl")),
                             C.LEDGER_ELIMINATION)
    return rev.unionByName(exp).unionByName(oth).unionByName(elim)


def line_rows(stored: DataFrame) -> DataFrame:
    """Rows of the business-line statement from rows in the stored ledger layout, journals included.

    Subtotal and memo accounts are left out, as are null and zero amounts.
    """
    scoped = nonzero_amounts(account_scope(stored, "line_statement"), "mo_amt")
    return scoped.select(*[c for c in LINE_KEYS if c != "period"], month_start("date").alias("period"),
                         "prim_subj", F.col("mo_amt").alias("amt"))


def line_statement(stored: DataFrame) -> DataFrame:
    """The business-line statement from rows in the stored ledger layout, journals included."""
    return profit_statement(line_rows(stored), LINE_KEYS).select(*LINE_KEYS, "prim_subj", "kind", "amt")
