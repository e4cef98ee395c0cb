"""Intercompany reconciliation.

Submitted entries are cleansed (text placeholders, amounts with thousands
separators, dates in several layouts) entirely with built-in expressions.
Each side of a reconciliation is summed per key before the two sides meet
in a null-safe full outer join, so a hot company pair reaches the shuffle
as one partial sum per task.  The alias and note tables are small lookups
and join by broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.amounts import parse_amount_text, parse_date_text
from ledgerline.functions.periods import in_months
from ledgerline.functions.ranking import sequence_numbers
from ledgerline.functions.text import is_blank, missing_to_empty, unicode_trim

STAGED_COLUMNS = C.RECON_TEXT_COLUMNS + ("amt", "date")


class EmptyFeedError(ValueError):
    """Raised when a reconciliation month has no entries."""


def cleanse_entries(entries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Entries with text placeholders emptied, amounts and dates parsed, blank categories dropped.

    An unparsable amount becomes 0 and an unparsable date the 1900-01-01
    sentinel; dates that are no text need no parsing.  Other text is kept
    exactly as given.  ``keep`` names extra input columns (such as ``id``) to
    carry along.
    """
    rows = entries.where(~is_blank(F.col("major_cat")))
    text = [missing_to_empty(F.col(c), C.MISSING_TEXT).alias(c) for c in C.RECON_TEXT_COLUMNS]
    amount = F.coalesce(parse_amount_text(F.col("amt")), F.lit(0).cast(C.MONEY)).alias("amt")
    is_date = entries.schema["date"].dataType.typeName() == "date"
    parsed = F.when(F.year("date").between(0, 9999), F.col("date")) if is_date else parse_date_text(F.col("date"))
    date = F.coalesce(parsed, F.lit(C.UNPARSED_DATE).cast("date")).alias("date")
    return rows.select(*keep, *text, amount, date)


def first_of_months(date: Column, months) -> Column:
    """Dated on the 1st of one of the months; with no selection, the 1st of any real month."""
    first = F.dayofmonth(date) == 1
    if months is None:
        return first & (date != F.lit(C.UNPARSED_DATE).cast("date"))
    return first & in_months(date, months)


def stage_entries(entries: DataFrame, months=None) -> DataFrame:
    """Cleansed entries dated on the 1st of the selected months (default: every month)."""
    staged = cleanse_entries(entries)
    return staged.where(first_of_months(F.col("date"), months))


def read_feed(entries: DataFrame, months=None, fail_when_empty: bool = True) -> DataFrame:
    """Raw feed rows dated on the 1st of the selected months, id dropped, note category cleared.

    Rows whose date text does not parse are not kept.  An empty result
    raises instead of returning nothing.
    """
    parsed = parse_date_text(F.col("date"))
    rows = entries.where(parsed.isNotNull() & first_of_months(parsed, months))
    cols = [F.lit(None).cast("string").alias(c) if c == "note_cat" else F.col(c)
            for c in entries.columns if c != "id"]
    out = rows.select(*cols)
    if fail_when_empty and out.isEmpty():
        raise EmptyFeedError("the intercompany feed has no entries for the requested month")
    return out


def alias_table(aliases: DataFrame) -> DataFrame:
    """Account to unified alias, with a missing alias as empty text."""
    return aliases.select(F.col("account"), F.coalesce(F.col("alias"), F.lit("")).alias("alias"))


def _with_alias(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    lookup = alias_table(aliases).select(
        F.col("account").alias("_account"), F.col("alias").alias("_alias"))
    joined = rows.join(lookup, F.col("prim_subj") == F.col("_account"), "left")
    return joined.withColumn("alias", F.coalesce(F.col("_alias"), F.lit(""))).drop("_account", "_alias")


def _side(rows: DataFrame, company: str, counterparty: str, keys: Sequence[str], name: str) -> DataFrame:
    keyed = rows.select(F.col(company).alias("company"), F.col(counterparty).alias("counterparty"),
                        *[F.col(k) for k in keys], "amt")
    return keyed.groupBy("company", "counterparty", *keys).agg(F.sum("amt").alias(name))


def _match(left: DataFrame, right: DataFrame, keys: Sequence[str], left_name: str, right_name: str,
           threshold: str) -> DataFrame:
    """Full null-safe match of two summed sides; missing sides are 0; differences at the threshold or more."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], right_name)
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = part if cond is None else cond & part
    joined = left.withColumn("_has_left", F.lit(True)).join(r, cond, "full")
    left_amt = F.bround(F.coalesce(F.col(left_name), F.lit(0)), 2).cast(C.CENTS)
    right_amt = F.bround(F.coalesce(F.col(right_name), F.lit(0)), 2).cast(C.CENTS)
    # Keys come from the left row when there is one, else from the right row; a null key stays null.
    has_left = F.col("_has_left").isNotNull()
    out = joined.select(
        *[F.when(has_left, F.col(k)).otherwise(F.col(f"_r_{k}")).alias(k) for k in keys],
        left_amt.alias(left_name), right_amt.alias(right_name))
    out = out.withColumn("difference", F.bround(F.col(left_name) - F.col(right_name), 2).cast(C.CENTS))
    return out.where(F.abs(F.col("difference")) >= F.lit(threshold).cast(C.CENTS))


def _balance_entries(staged: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = _with_alias(staged.where(F.col("major_cat") == C.RECON_BALANCES), aliases)
    return rows.where(F.col("prim_subj").contains(C.RECEIVABLE_MARK)), rows.where(
        F.col("prim_subj").contains(C.PAYABLE_MARK) & F.col("co_abbr").isNotNull() & F.col("cp_abbr").isNotNull())


def _trade_entries(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    return staged.where(F.col("major_cat") == C.RECON_SALES), staged.where(F.col("major_cat") == C.RECON_PURCHASES)


def _cash_entries(staged: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = _with_alias(staged.where(F.col("major_cat") == C.RECON_CASH), aliases)
    return (rows.where(F.col("prim_subj").isin(*C.CASH_RECEIPT_ACCOUNTS) & (F.col("alias") != "")),
            rows.where(F.col("prim_subj").isin(*C.CASH_PAYMENT_ACCOUNTS)))


def reconcile_balances(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    """Receivable against payable balances per company, counterparty, alias and date."""
    receivable, payable = _balance_entries(staged, aliases)
    left = _side(receivable, "co_abbr", "cp_abbr", ["alias", "date"], "receivable_amt")
    right = _side(payable, "cp_abbr", "co_abbr", ["alias", "date"], "payable_amt")
    keys = ["company", "counterparty", "alias", "date"]
    return _match(left, right, keys, "receivable_amt", "payable_amt", C.BALANCE_THRESHOLD) \
        .select(*keys, "receivable_amt", "payable_amt", "difference")


def reconcile_trade(staged: DataFrame) -> DataFrame:
    """Sales against the counterparty's purchases per pair and date."""
    sales, purchases = _trade_entries(staged)
    left = _side(sales, "co_abbr", "cp_abbr", ["date"], "sales_amt")
    right = _side(purchases, "cp_abbr", "co_abbr", ["date"], "purchase_amt")
    keys = ["company", "counterparty", "date"]
    return _match(left, right, keys, "sales_amt", "purchase_amt", C.TRADE_THRESHOLD) \
        .select(*keys, "sales_amt", "purchase_amt", "difference")


def reconcile_cashflow(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cash receipts against the counterparty's payments per pair, alias and date.

    Receipts on an account without an alias are dropped; payments keep an
    empty alias.
    """
    receipts, payments = _cash_entries(staged, aliases)
    left = _side(receipts, "co_abbr", "cp_abbr", ["alias", "date"], "receipt_amt")
    right = _side(payments, "cp_abbr", "co_abbr", ["alias", "date"], "payment_amt")
    keys = ["company", "counterparty", "alias", "date"]
    return _match(left, right, keys, "receipt_amt", "payment_amt", C.CASH_THRESHOLD) \
        .select(*keys, "receipt_amt", "payment_amt", "difference")


def ranked_differences(balances: DataFrame) -> DataFrame:
    """Balance differences from the largest absolute amount down, nameless rows dropped."""
    named = balances.where(~(is_blank(F.col("company")) & is_blank(F.col("counterparty"))))
    order = [F.abs(F.col("difference")).desc(), F.col("company").asc_nulls_first(),
             F.col("counterparty").asc_nulls_first(), F.col("alias").asc_nulls_first(),
             F.col("date").asc_nulls_first()]
    numbered = sequence_numbers(named, order, "position", first=1)
    return numbered.select(F.col("position").cast("int").alias("position"), "company", "counterparty", "alias",
                           "date", "difference")


def attach_explanations(results: DataFrame, notes: DataFrame, keys: Sequence[str],
                        reason_col: str = "diff_reason") -> DataFrame:
    """Attach a recorded reason where every shared column, amounts included, matches a note.

    Names of both sides are compared without surrounding Unicode white space,
    and a null as empty text; results keep their names as they are.  One reason is kept per note key, so duplicate notes never multiply
    result rows.  A result whose amount changed since the note loses it.
    """
    shared = [k for k in keys if k in notes.columns and k in results.columns]

    def compared(df: DataFrame, k: str) -> Column:
        return F.coalesce(unicode_trim(df[k]), F.lit("")) if dict(df.dtypes)[k] == "string" else df[k]

    cleaned = notes.select(
        *[compared(notes, k).alias(f"_n_{k}") for k in shared],
        F.col(reason_col).alias("_reason"))
    one = cleaned.groupBy(*[f"_n_{k}" for k in shared]).agg(F.min("_reason").alias("_reason"))
    cond = None
    for k in shared:
        part = compared(results, k).eqNullSafe(F.col(f"_n_{k}"))
        cond = part if cond is None else cond & part
    joined = results.join(one, cond, "left")
    return joined.select(*results.columns, F.col("_reason").alias(reason_col))


def union_common(feed: DataFrame, sheets: DataFrame) -> DataFrame:
    """Feed and sheet entries on the columns both have; all feed columns when the sheets are empty."""
    feed_empty = feed.isEmpty()
    sheets_empty = sheets.isEmpty()
    if feed_empty and sheets_empty:
        raise EmptyFeedError("neither the feed nor the sheets hold entries")
    if sheets_empty:
        return feed
    common = [c for c in feed.columns if c in sheets.columns]
    return feed.select(*common).unionByName(sheets.select(*common))


def published_results(balances: DataFrame, trade: DataFrame, cash: DataFrame) -> DataFrame:
    """The three results in one layout: side amounts as left and right, ISO text dates."""
    def shape(df, tag, left, right, alias=True):
        return df.select(
            F.lit(tag).alias("result"), "company", "counterparty",
            (F.col("alias") if alias else F.lit(None).cast("string")).alias("alias"),
            F.date_format("date", "yyyy-MM-dd").alias("date"),
            F.col(left).alias("left_amt"), F.col(right).alias("right_amt"), "difference")

    return (shape(balances, "balances", "receivable_amt", "payable_amt")
            .unionByName(shape(trade, "trade", "sales_amt", "purchase_amt", alias=False))
            .unionByName(shape(cash, "cash", "receipt_amt", "payment_amt")))


RESULT_KEYS = ("result", "company", "counterparty", "alias", "date")


def difference_causes(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    """The amounts behind each reported difference that one side booked more often than the other.

    ``staged`` carries the entries' ``id``.  Entries of both sides with the same amount cancel one for one, and
    amounts of 0 are ignored.  ``left_count`` and ``right_count`` say how many entries each side has,
    ``open_amt`` is what they leave open, and ``entry_ids`` lists the entries of the side that has more.
    The open amounts of a difference add up to it, but for rounding.
    """
    def shape(result: str, rows: DataFrame, left: bool) -> DataFrame:
        company, counterparty = ("co_abbr", "cp_abbr") if left else ("cp_abbr", "co_abbr")
        return rows.where("amt != 0").select(
            F.lit(result).alias("result"), F.col(company).alias("company"), F.col(counterparty).alias("counterparty"),
            F.col("alias") if "alias" in rows.columns else F.lit(None).cast("string").alias("alias"),
            "date", "amt", "id", F.lit(left).alias("left"))

    sides = {"balances": _balance_entries(staged, aliases), "trade": _trade_entries(staged), "cash": _cash_entries(staged, aliases)}
    entries = reduce(DataFrame.unionByName, [
        shape(result, rows, left) for result, pair in sides.items() for rows, left in zip(pair, (True, False))])
    ids = F.when(F.col("left_count") > F.col("right_count"), F.col("left_ids")).otherwise(F.col("right_ids"))
    amounts = entries.groupBy(*RESULT_KEYS, "amt").agg(
        F.count_if("left").alias("left_count"), F.count_if(~F.col("left")).alias("right_count"),
        F.collect_list(F.when(F.col("left"), F.col("id"))).alias("left_ids"),
        F.collect_list(F.when(~F.col("left"), F.col("id"))).alias("right_ids"),
    ).where("left_count != right_count").withColumns({
        "open_amt": (F.col("amt") * (F.col("left_count") - F.col("right_count"))).cast(C.MONEY), "entry_ids": F.sort_array(ids)})
    reported = published_results(
        reconcile_balances(staged, aliases), reconcile_trade(staged), reconcile_cashflow(staged, aliases)).select(
        *[(F.to_date(k) if k == "date" else F.col(k)).alias(f"_{k}") for k in RESULT_KEYS])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in RESULT_KEYS])
    return amounts.join(reported, same, "left_semi").select(
        *RESULT_KEYS, "amt", "left_count", "right_count", "open_amt", "entry_ids")
