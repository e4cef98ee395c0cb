"""Journals that move pool other-P&L to business lines.

Pool rows of the other-P&L ledger are summed per posting key and spread,
each spread amount posted twice: an allocation to the line and a negated
reversal on the pool, so every journal nets to zero.  Shared-rate journals
meet the broadcast monthly rate table; own-rate accrual journals meet the
document's rules in a shuffle join on ``source_no`` (rules grow with the
facts).  Sums are taken before any join, so a hot document or unit is
reduced to one row per key by partial aggregation first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.amounts import money
from ledgerline.operators.allocation import rules_of
from ledgerline.operators.transforms import recode_deferred_unit

POOL_KEYS = ("date", "year", "source_no", "unique_lvl", "source_lvl", "prim_subj")
JOURNAL_COLUMNS = ("source_no", "fin_con", "fin_ind", "unique_lvl", "source_lvl", "bus_line", "category",
                   "prim_subj", "date", "year", "mo_amt", "rate")


FLAGS = ("_has_accrual_shared", "_has_accrual_special")


def pool_sums(ledger: DataFrame, where: Column | None = None) -> DataFrame:
    """Pool-line rows summed per posting key; rows with a null key drop out.

    The document's accrual flags ride along in the key (they depend on the
    document only), so one aggregation serves every journal kind.
    """
    pool = ledger.where(F.col("bus_line") == C.POOL_LINE)
    if where is not None:
        pool = pool.where(where)
    for k in POOL_KEYS:
        pool = pool.where(F.col(k).isNotNull())
    return pool.groupBy(*POOL_KEYS, *FLAGS).agg(F.sum("mo_amt").cast(C.MONEY).alias("_pool_sum"))


def _post(spread: DataFrame, allocation_tag: str, reversal_tag: str, category: str) -> DataFrame:
    """Allocation and reversal legs for each non-zero spread amount ``_amt`` on line ``_line``."""
    posted = spread.where(F.col("_amt").isNotNull() & (F.col("_amt") != 0))
    legs = F.array(
        F.struct(F.col("_line").alias("bus_line"), F.col("_amt").alias("mo_amt"),
                 F.lit(allocation_tag).alias("fin_ind")),
        F.struct(F.lit(C.POOL_LINE).alias("bus_line"), (-F.col("_amt")).cast(C.MONEY).alias("mo_amt"),
                 F.lit(reversal_tag).alias("fin_ind")),
    )
    out = posted.select(*POOL_KEYS, F.col("_rate").alias("rate"), F.inline(legs))
    return out.select(
        "source_no", F.lit(C.ADJUSTMENT_ENTITY).alias("fin_con"), "fin_ind", "unique_lvl", "source_lvl",
        "bus_line", F.lit(category).alias("category"), "prim_subj", "date", "year", "mo_amt", "rate")


def _spread_at_shared_rate(sums: DataFrame, rates: DataFrame) -> DataFrame:
    r = rates.select(
        F.col("date").alias("_rate_date"), F.col("bus_line").alias("_line"), F.col("rate").alias("_rate"))
    joined = sums.join(r, F.col("date") == F.col("_rate_date"))
    return joined.withColumn("_amt", money(F.col("_pool_sum") * F.col("_rate")))


def _shared_from_sums(sums: DataFrame, rates: DataFrame) -> DataFrame:
    where = ~F.col("_has_accrual_shared") & ~F.col("_has_accrual_special")
    spread = _spread_at_shared_rate(sums.where(where), rates)
    return _post(spread, C.SHARED_ALLOCATION, C.SHARED_REVERSAL, C.CAT_SHARED)


def _accrual_shared_from_sums(sums: DataFrame, rates: DataFrame) -> DataFrame:
    spread = _spread_at_shared_rate(sums.where(F.col("_has_accrual_shared")), rates)
    return _post(spread, C.ACCRUAL_ALLOCATION, C.ACCRUAL_REVERSAL, C.CAT_ACCRUED)


def _accrual_special_from_sums(sums: DataFrame, rules: DataFrame) -> DataFrame:
    own = rules_of(rules, [C.CLASS_ACCRUAL_SPECIAL]).select(
        "source_no", F.col("bus_line").alias("_line"), F.col("rate").alias("_rate"))
    spread = sums.where(F.col("_has_accrual_special")).join(own, "source_no") \
        .withColumn("_amt", money(F.col("_pool_sum") * F.col("_rate")))
    out = _post(spread, C.ACCRUAL_ALLOCATION, C.ACCRUAL_REVERSAL, C.CAT_ACCRUED)
    return out.withColumn("source_lvl", recode_deferred_unit(F.col("source_lvl")))


def shared_pnl_journal(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Pool other-P&L of documents without accrual rules, spread at the shared rate."""
    return _shared_from_sums(pool_sums(ledger), rates)


def accrual_shared_journal(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Pool postings of documents with a shared-rate accrual rule, spread at the shared rate."""
    return _accrual_shared_from_sums(pool_sums(ledger, F.col("_has_accrual_shared")), rates)


def accrual_special_journal(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Pool postings of documents with own-rate accrual rules, spread at those rules' rates."""
    return _accrual_special_from_sums(pool_sums(ledger, F.col("_has_accrual_special")), rules)


def ledger_journals(stored: DataFrame, rules: DataFrame, rates: DataFrame) -> DataFrame:
    """All three journal kinds for the pool rows of the whole business-line ledger, whatever ledger they came from.

    ``stored`` has the stored layout.  One aggregation serves every kind; the accrual rules of a document join its sums.
    The keys' null tests stand before it for all kinds alike.  Joins would add them for some kinds only, and Spark would read
    and sum the pool rows anew for each of these.  For the same reason one column holds both accrual marks of a document.
    """
    rows = stored.where(F.col("bus_line") == C.POOL_LINE).select(
        "date", "year", "source_no", F.col("sec_dist_lvl").alias("unique_lvl"), F.col("unique_lvl").alias("source_lvl"),
        "prim_subj", "mo_amt")
    for key in POOL_KEYS:
        rows = rows.where(F.col(key).isNotNull())
    shared, special = 1, 2
    accrued = rules_of(rules, C.ACCRUAL_CLASSES).groupBy("source_no").agg(
        F.bit_or(F.when(F.col("class") == C.CLASS_ACCRUAL_SHARED, shared).otherwise(special)).alias("_accruals"))
    sums = rows.groupBy(*POOL_KEYS).agg(F.sum("mo_amt").cast(C.MONEY).alias("_pool_sum")).join(accrued, "source_no", "left")
    for flag, kind in zip(FLAGS, (shared, special), strict=True):
        sums = sums.withColumn(flag, F.coalesce(F.col("_accruals").bitwiseAND(kind) != 0, F.lit(False)))
    return (_shared_from_sums(sums, rates)
            .unionByName(_accrual_shared_from_sums(sums, rates))
            .unionByName(_accrual_special_from_sums(sums, rules)))
