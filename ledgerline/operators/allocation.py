"""Allocation of ledger rows to business lines.

A document (``source_no``) is split by its rules of the ledger's class, one
output row per fact row and rule, with measures scaled by the rule's rate.
Documents without rules fall back to their own unit's business line at rate
1.  Expense additionally sends the unallocated remainder of partly ruled
documents to the shared pool, and pool rows are later spread over lines by
the shared rate of their date.

Plan shape.  Rules grow with the facts, so they are never broadcast: the
facts and the per-document rule table meet in one shuffle join on
``source_no`` (a left join, so rule split, residual and default attribution
come out of the same pass).  Org units and monthly rates are small
dimensions and join by broadcast after a size check.  A hot document or a
hot unit therefore never concentrates in one task beyond what the
sort-merge join on ``source_no`` sees, and adaptive skew-join handling splits
an oversized ``source_no`` partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.amounts import money, ratio

_RULE_COLUMNS = ("_rule_unit", "_rule_line", "_rule_category", "_rule_rate", "_residual")


def attributable(df: DataFrame, unit_col: str = "unique_lvl") -> DataFrame:
    """Rows whose unit is present and not marked unattributed."""
    unit = F.col(unit_col)
    return df.where(unit.isNotNull() & ~unit.contains(C.UNATTRIBUTED_MARK))


def rules_of(rules: DataFrame, classes: Sequence[str]) -> DataFrame:
    return rules.where(F.col("class").isin(*classes))


def office_to_category(col: Column) -> Column:
    """Front office reads as direct attribution, middle and back office as indirect."""
    out = col
    for office, category in C.OFFICE_TO_CATEGORY.items():
        out = F.when(col == office, F.lit(category)).otherwise(out)
    return out


def _rule_rows(rules: DataFrame, classes: Sequence[str], recode_office: bool = False) -> DataFrame:
    category = F.col("category")
    if recode_office:
        category = office_to_category(category)
    return rules_of(rules, classes).select(
        "source_no",
        F.col("unique_lvl").alias("_rule_unit"),
        F.col("bus_line").alias("_rule_line"),
        category.alias("_rule_category"),
        F.col("rate").alias("_rule_rate"),
        F.lit(False).alias("_residual"),
    )


def residual_rules(rules: DataFrame, classes: Sequence[str]) -> DataFrame:
    """One pool rule per document whose non-null rule rates total t < 1, at rate 1 - t."""
    totals = rules_of(rules, classes).groupBy("source_no").agg(
        F.coalesce(F.sum("rate"), F.lit(0)).alias("_total"))
    return totals.where(F.col("_total") < 1).select(
        "source_no",
        F.lit(None).cast("string").alias("_rule_unit"),
        F.lit(C.POOL_LINE).alias("_rule_line"),
        F.lit(C.CAT_SHARED).alias("_rule_category"),
        ratio(F.lit(1) - F.col("_total")).alias("_rule_rate"),
        F.lit(True).alias("_residual"),
    )


def document_rules(rules: DataFrame, classes: Sequence[str], *, with_residual: bool = False,
                   recode_office: bool = False) -> DataFrame:
    """Per-document allocation rules of the given classes, optionally with residual pool rules."""
    out = _rule_rows(rules, classes, recode_office)
    if with_residual:
        out = out.unionByName(residual_rules(rules, classes))
    return out


def _org_lines(org: DataFrame) -> DataFrame:
    return org.select(
        F.col("unique_lvl").alias("_org_unit"), F.col("bus_line").alias("_org_line"))


def _default_category(line: Column, pool_category: str) -> Column:
    return F.when(line == C.POOL_LINE, F.lit(pool_category)).otherwise(F.lit(C.CAT_DIRECT))


def allocate(facts: DataFrame, doc_rules: DataFrame, org: DataFrame, measures: Sequence[str], *,
             pool_category: str, swap_units: bool = False, default_where: Column | None = None,
             rule_where: Column | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Split ruled documents by their rules and attribute the others to their unit's line.

    The facts keep their columns; ``unique_lvl`` becomes the rule's unit
    (``swap_units`` keeps the fact's unit there and puts the rule's unit in
    ``source_lvl``), and ``source_lvl``, ``bus_line``, ``category`` and
    ``rate`` are added.  Residual rules book to the fact's own unit.
    ``default_where`` and ``rule_where`` restrict which fact rows take each
    path; by default ruled documents split and the rest default.  A rule
    row with a null line is a marker that sends its document down the
    default path as well.  ``carry`` names ``doc_rules`` columns to keep.
    """
    joined = facts.join(doc_rules, "source_no", "left")
    joined = joined.join(_org_lines(org), F.col("unique_lvl") == F.col("_org_unit"), "left")
    ruled = F.col("_rule_line").isNotNull()
    fact_unit = F.col("unique_lvl")
    rule_unit = F.when(F.col("_residual"), fact_unit).otherwise(F.col("_rule_unit"))
    if swap_units:
        out_unit, out_source = fact_unit, rule_unit
    else:
        out_unit, out_source = rule_unit, fact_unit
    rule_rate = F.col("_rule_rate")
    select = []
    for name in facts.columns:
        if name == "unique_lvl":
            select.append(F.when(ruled, out_unit).otherwise(fact_unit).alias("unique_lvl"))
        elif name in measures:
            select.append(F.when(ruled, money(F.col(name) * rule_rate)).otherwise(F.col(name)).alias(name))
        else:
            select.append(F.col(name))
    select += [
        F.when(ruled, out_source).otherwise(fact_unit).alias("source_lvl"),
        F.when(ruled, F.col("_rule_line")).otherwise(F.col("_org_line")).alias("bus_line"),
        F.when(ruled, F.col("_rule_category"))
        .otherwise(_default_category(F.col("_org_line"), pool_category)).alias("category"),
        F.when(ruled, rule_rate).otherwise(ratio(F.lit(1))).alias("rate"),
        ruled.alias("_ruled"),
    ]
    select += [F.col(c) for c in carry]
    out = joined.select(*select)
    keep = None
    if default_where is not None:
        keep = ~F.col("_ruled") & default_where
    if rule_where is not None:
        part = F.col("_ruled") & rule_where
        keep = part if keep is None else (keep | part)
    if keep is not None:
        out = out.where(keep)
    return out.drop("_ruled")


def rule_split(facts: DataFrame, rules: DataFrame, classes: Sequence[str], measures: Sequence[str], *,
               swap_units: bool = False, recode_office: bool = False) -> DataFrame:
    """One row per fact row and matching rule; measures scaled by the rule's rate."""
    r = _rule_rows(rules, classes, recode_office)
    joined = facts.join(r, "source_no")
    fact_unit = F.col("unique_lvl")
    unit, source = (fact_unit, F.col("_rule_unit")) if swap_units else (F.col("_rule_unit"), fact_unit)
    select = []
    for name in facts.columns:
        if name == "unique_lvl":
            select.append(unit.alias("unique_lvl"))
        elif name in measures:
            select.append(money(F.col(name) * F.col("_rule_rate")).alias(name))
        else:
            select.append(F.col(name))
    select += [source.alias("source_lvl"), F.col("_rule_line").alias("bus_line"),
               F.col("_rule_category").alias("category"), F.col("_rule_rate").alias("rate")]
    return joined.select(*select)


def default_attribution(facts: DataFrame, rules: DataFrame, org: DataFrame, classes: Sequence[str], *,
                        pool_category: str) -> DataFrame:
    """Rows of documents without rules of the classes, at their unit's line and rate 1."""
    ruled = rules_of(rules, classes).select("source_no")
    unruled = facts.join(ruled, "source_no", "left_anti")
    joined = unruled.join(_org_lines(org), F.col("unique_lvl") == F.col("_org_unit"), "left")
    return joined.select(
        *facts.columns,
        F.col("unique_lvl").alias("source_lvl"),
        F.col("_org_line").alias("bus_line"),
        _default_category(F.col("_org_line"), pool_category).alias("category"),
        ratio(F.lit(1)).alias("rate"),
    )


def residual_split(facts: DataFrame, rules: DataFrame, classes: Sequence[str],
                   measures: Sequence[str]) -> DataFrame:
    """Pool rows for the unallocated remainder 1 - t of partly ruled documents, in the fact's unit."""
    joined = facts.join(residual_rules(rules, classes), "source_no")
    select = [money(F.col(n) * F.col("_rule_rate")).alias(n) if n in measures else F.col(n)
              for n in facts.columns]
    select += [F.col("unique_lvl").alias("source_lvl"), F.col("_rule_line").alias("bus_line"),
               F.col("_rule_category").alias("category"), F.col("_rule_rate").alias("rate")]
    return joined.select(*select)


def rename_lines(df: DataFrame, date_col: str, renames=C.LINE_RENAMES, line_col: str = "bus_line") -> DataFrame:
    """Rename business lines from their effective date on: rules of (old, new, effective_from)."""
    line = F.col(line_col)
    out = line
    for old, new, effective in renames:
        out = F.when((line == old) & (F.col(date_col) >= F.lit(effective).cast("date")), F.lit(new)).otherwise(out)
    return df.withColumn(line_col, out)


def spread_pool(df: DataFrame, rates: DataFrame, *, date_col: str, amounts: Sequence[str],
                spread_category: str | None = None) -> DataFrame:
    """Replace each pool-line row by one row per line at the shared rate of its date.

    The row's ``rate`` is overwritten by the shared rate and its amounts are
    scaled.  A pool row with no rate on its date stays as it is; rows of
    other lines, and rows with a null line, pass through.  The rate table
    has one row per line and month, so it is broadcast.
    """
    r = rates.select(
        F.col("date").alias("_rate_date"), F.col("bus_line").alias("_rate_line"),
        F.col("rate").alias("_rate"))
    cond = (F.col("bus_line") == F.lit(C.POOL_LINE)) & (F.col(date_col) == F.col("_rate_date"))
    joined = df.join(r, cond, "left")
    hit = F.col("_rate_line").isNotNull()
    select = []
    for name in df.columns:
        if name == "bus_line":
            select.append(F.when(hit, F.col("_rate_line")).otherwise(F.col(name)).alias(name))
        elif name == "rate":
            select.append(F.when(hit, F.col("_rate")).otherwise(F.col(name)).alias(name))
        elif name in amounts:
            select.append(F.when(hit, money(F.col(name) * F.col("_rate"))).otherwise(F.col(name)).alias(name))
        elif name == "category" and spread_category is not None:
            select.append(F.when(hit, F.lit(spread_category)).otherwise(F.col(name)).alias(name))
        else:
            select.append(F.col(name))
    return joined.select(*select)


def unpivot_revenue(df: DataFrame, amount_col: str = C.REVENUE_AMOUNT,
                    cost_cols: Sequence[str] = C.REVENUE_COST_COLUMNS) -> DataFrame:
    """One revenue row and one cost-of-sales row per non-null cost column.

    ``prim_subj`` is the account, ``mo_amt`` the amount and ``cost_kind``
    the source cost column (null on the revenue row).  Other columns are
    repeated on every row; null amounts give no row.
    """
    measures = (amount_col,) + tuple(cost_cols)
    keep = [c for c in df.columns if c not in measures]
    legs = [F.struct(F.lit(C.ACC_REVENUE).alias("prim_subj"), F.lit(None).cast("string").alias("cost_kind"),
                     F.col(amount_col).cast(C.MONEY).alias("mo_amt"))]
    legs += [F.struct(F.lit(C.ACC_COST).alias("prim_subj"), F.lit(c).alias("cost_kind"),
                      F.col(c).cast(C.MONEY).alias("mo_amt")) for c in cost_cols]
    exploded = df.select(*keep, F.inline(F.array(*legs)))
    return exploded.where(F.col("mo_amt").isNotNull())
