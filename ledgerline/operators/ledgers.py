"""Per-ledger allocation: revenue, expense, other P&L and balance ledgers.

Each function configures the reusable allocation operators for one ledger
and takes a month selection (``None`` for all months) that reaches the
Parquet scan as a date-range predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.amounts import scaled
from ledgerline.functions.periods import in_months
from ledgerline.operators.allocation import (
    _default_category,
    _rule_rows,
    allocate,
    attributable,
    document_rules,
    office_to_category,
    rename_lines,
    rules_of,
    spread_pool,
    unpivot_revenue,
)
from ledgerline.session import scratch_path

REVENUE_OUTPUT = ("source_no", "fin_con", "fin_ind", "unique_lvl", "source_lvl", "bus_line", "category",
                  "acct_period", "year", "prim_subj", "mo_amt", "rate")
EXPENSE_OUTPUT = ("source_no", "fin_con", "fin_ind", "unique_lvl", "source_lvl", "bus_line", "category",
                  "prim_subj", "exp_item_code", "acct_period", "year", "exp_amt", "rate")
OTHER_OUTPUT = ("source_no", "fin_con", "fin_ind", "unique_lvl", "source_lvl", "bus_line", "category",
                "prim_subj", "date", "year", "mo_amt", "rate")
BALANCE_KEYS = ("source_no", "unique_lvl", "source_lvl", "bus_line", "category", "acct_period", "rate")


def revenue_lines(revenue: DataFrame, rules: DataFrame, org: DataFrame, months=None) -> DataFrame:
    """Allocated revenue as long revenue and cost-of-sales rows, before the pool spread."""
    facts = attributable(revenue.where(in_months("acct_period", months)))
    measures = (C.REVENUE_AMOUNT,) + C.REVENUE_COST_COLUMNS
    split = allocate(facts, document_rules(rules, [C.CLASS_REVENUE]), org, measures,
                     pool_category=C.POOL_LINE)
    long = unpivot_revenue(split)
    return rename_lines(long, "acct_period")


def allocate_revenue(revenue: DataFrame, rules: DataFrame, org: DataFrame, rates: DataFrame,
                     months=None) -> DataFrame:
    """Revenue and its costs per business line, pool rows spread at the shared rate."""
    long = revenue_lines(revenue, rules, org, months)
    spread = spread_pool(long, rates, date_col="acct_period",
                         amounts=("mo_amt", "orig_curr_amt", "tax_amt"))
    return spread.select(*REVENUE_OUTPUT)


def expense_lines(expense: DataFrame, rules: DataFrame, org: DataFrame, months=None) -> DataFrame:
    """Expense split by rules, residual to the pool and unit defaults, before the pool spread."""
    facts = attributable(expense.where(in_months("acct_period", months)))
    doc_rules = document_rules(rules, [C.CLASS_EXPENSE], with_residual=True)
    split = allocate(facts, doc_rules, org, ("exp_amt",), pool_category=C.CAT_SHARED)
    return rename_lines(split, "acct_period")


def allocate_expense(expense: DataFrame, rules: DataFrame, org: DataFrame, rates: DataFrame,
                     months=None) -> DataFrame:
    """Expense per business line, pool rows spread at the shared rate of their month."""
    split = expense_lines(expense, rules, org, months)
    spread = spread_pool(split, rates, date_col="acct_period", amounts=("exp_amt",))
    return spread.select(*EXPENSE_OUTPUT)


def other_pnl_flags(rules: DataFrame) -> DataFrame:
    """Per document: whether it has an other-P&L rule and either kind of accrual rule."""
    cls = F.col("class")
    return rules_of(rules, (C.CLASS_OTHER,) + C.ACCRUAL_CLASSES).groupBy("source_no").agg(
        F.max(cls == C.CLASS_OTHER).alias("_has_other"),
        F.max(cls == C.CLASS_ACCRUAL_SHARED).alias("_has_accrual_shared"),
        F.max(cls == C.CLASS_ACCRUAL_SPECIAL).alias("_has_accrual_special"),
    )


_FLAGS = ("_has_other", "_has_accrual_shared", "_has_accrual_special")


def other_pnl_ledger(pnl: DataFrame, rules: DataFrame, org: DataFrame, months=None,
                     keep_flags: bool = False) -> DataFrame:
    """Other P&L per business line, with the rule's unit in ``source_lvl``.

    Documents with other-P&L rules split by them; documents without one
    default to their attributable unit's line, and every document with an
    accrual rule also takes the default path, so a document with both kinds
    appears in both.  The per-document flags and the other-P&L rules share
    the facts' one shuffle on ``source_no``: the rule table carries a marker
    row for accrual documents that makes the left join emit their default row.
    """
    excluded = C.ACCOUNT_EXCLUSIONS["allocation"]
    facts = pnl.where(in_months("date", months)).where(~F.col("prim_subj").isin(*excluded))
    flags = other_pnl_flags(rules)
    other_rules = _rule_rows(rules, [C.CLASS_OTHER]).join(flags, "source_no")
    markers = flags.where(F.col("_has_accrual_shared") | F.col("_has_accrual_special")).select(
        "source_no",
        F.lit(None).cast("string").alias("_rule_unit"),
        F.lit(None).cast("string").alias("_rule_line"),
        F.lit(None).cast("string").alias("_rule_category"),
        F.lit(None).cast(C.RATIO).alias("_rule_rate"),
        F.lit(False).alias("_residual"),
        *_FLAGS,
    )
    doc_rules = other_rules.unionByName(markers)
    flag = {f: F.coalesce(F.col(f), F.lit(False)) for f in _FLAGS}
    unit = F.col("unique_lvl")
    default_where = ((~flag["_has_other"] & unit.isNotNull() & ~unit.contains(C.UNATTRIBUTED_MARK))
                     | flag["_has_accrual_shared"] | flag["_has_accrual_special"])
    out = allocate(facts, doc_rules, org, ("mo_amt",), pool_category=C.POOL_LINE, swap_units=True,
                   default_where=default_where, rule_where=F.lit(True), carry=_FLAGS)
    out = out.where(F.col("mo_amt").isNotNull())
    for f in _FLAGS:
        out = out.withColumn(f, flag[f])
    if keep_flags:
        return out.select(*OTHER_OUTPUT, *_FLAGS)
    return out.select(*OTHER_OUTPUT)


def allocate_balances(facts: DataFrame, rules: DataFrame, org: DataFrame, rule_class: str,
                      measures: Sequence[str], months=None) -> DataFrame:
    """Balance ledgers: rule split or the unit's line.

    Rule categories name office tiers and are read as direct or indirect
    attribution.  No residual and no pool spread.  Every measure column is
    kept, in input order, even when it is all null.
    """
    scoped = attributable(facts.where(in_months("acct_period", months)))
    for m in measures:
        if m not in scoped.columns:
            scoped = scoped.withColumn(m, F.lit(None).cast(C.MONEY))
    doc_rules = document_rules(rules, [rule_class], recode_office=True)
    out = allocate(scoped, doc_rules, org, measures, pool_category=C.POOL_LINE)
    return out.select(*BALANCE_KEYS, *[F.col(m).cast(C.MONEY).alias(m) for m in measures])


def allocate_receivables(receivables, rules, org, months=None) -> DataFrame:
    return allocate_balances(receivables, rules, org, C.CLASS_RECEIVABLE, C.RECEIVABLE_MEASURES, months)


def stock_rules(stock: DataFrame) -> DataFrame:
    """Split rules that stock documents carry themselves, in the layout of the rule table.

    A document entered twice has its rules once.
    """
    return stock.select("source_no", "class", "rules").distinct().select("source_no", "class", F.inline("rules"))


def allocate_stock(stock: DataFrame, org: DataFrame, measures: Sequence[str], months=None) -> DataFrame:
    """Stock balances split by the rules each row carries, or at its unit's line where it has none.

    A number that returns in another month with other rules follows those there.  Rules stay in their
    row, so nothing is shuffled.
    """
    scoped = attributable(stock.where(in_months("acct_period", months)))
    joined = scoped.join(org.select(F.col("unique_lvl").alias("_org_unit"), F.col("bus_line").alias("_org_line")),
                         F.col("unique_lvl") == F.col("_org_unit"), "left")
    own = F.transform("rules", lambda rule: F.struct(
        rule["unique_lvl"].alias("_unit"), rule["bus_line"].alias("bus_line"),
        office_to_category(rule["category"]).alias("category"), rule["rate"].cast(C.RATIO).alias("rate")))
    default = F.array(F.struct(
        F.col("unique_lvl").alias("_unit"), F.col("_org_line").alias("bus_line"),
        _default_category(F.col("_org_line"), C.POOL_LINE).alias("category"), F.lit(1).cast(C.RATIO).alias("rate")))
    split = joined.select("*", F.inline(F.when(F.size("rules") > 0, own).otherwise(default)))
    return split.select(
        "source_no", F.col("_unit").alias("unique_lvl"), F.col("unique_lvl").alias("source_lvl"), "bus_line", "category",
        "acct_period", "rate", *[scaled(F.col(m), F.col("rate")).alias(m) for m in measures])


def allocate_inventory(stock: DataFrame, org: DataFrame, months=None) -> DataFrame:
    return allocate_stock(stock.where(F.col("class") == C.CLASS_INVENTORY), org, C.INVENTORY_MEASURES, months)


def allocate_in_transit(stock: DataFrame, org: DataFrame, months=None) -> DataFrame:
    return allocate_stock(stock.where(F.col("class") == C.CLASS_IN_TRANSIT), org, C.IN_TRANSIT_MEASURES, months)


def rate_totals(rules: DataFrame, keys: Sequence[str] = ("source_no", "class")) -> DataFrame:
    """Per key: the summed rule rate (null rates ignored, 0 when all null) and rule count."""
    return rules.groupBy(*keys).agg(
        F.coalesce(F.sum("rate"), F.lit(0)).cast("decimal(23,10)").alias("total_rate"),
        F.count(F.lit(1)).alias("n_rules"),
    )


def rate_check(rules: DataFrame, keys: Sequence[str] = ("source_no", "class")) -> DataFrame:
    """Rule sets whose rates do not total exactly 1."""
    return rate_totals(rules, keys).where(F.col("total_rate") != 1)


class RateCheckError(ValueError):
    """Raised when split rules do not total 1; ``path`` is the table that lists every such rule set."""

    def __init__(self, count: int, path: str):
        self.count, self.path = count, path
        super().__init__(f"{count} rule sets do not total 1; they are listed in {path}")


def enforce_rate_check(rules: DataFrame, classes: Sequence[str]) -> None:
    """Fail an allocation run when any rule set of the classes misses 1, after saving all of them as a table."""
    path = scratch_path(rules.sparkSession, "failed-rules")
    found = Observation()
    rate_check(rules_of(rules, classes)).observe(found, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    if found.get["rows"]:
        raise RateCheckError(found.get["rows"], path)
