"""Intercompany reconciliation jobs: staging, the three reconciliations, ranking and publishing.

Month selections default to every month: a run over all months gives the
same rows as the union of one-month runs, because every reconciliation key
includes the entry date.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.periods import month_start, parse_month
from ledgerline.operators import recon as RC
from ledgerline.session import reliable_checkpoint, scratch_path
from ledgerline.sources.sinks import replace_period
from ledgerline.sources.tables import Warehouse


def _months(target_months):
    if target_months is None:
        return None
    if isinstance(target_months, (str,)) or not hasattr(target_months, "__iter__"):
        target_months = [target_months]
    return [parse_month(m) for m in target_months]


def recon_staging(spark: SparkSession, root: str, target_months=None) -> DataFrame:
    """Cleansed intercompany entries dated on the 1st of the target months."""
    return RC.stage_entries(Warehouse(spark, root).ic_entries, _months(target_months))


def recon_feed(spark: SparkSession, root: str, target_months=None) -> DataFrame:
    """Upstream feed rows of the target months; fails when there are none."""
    return RC.read_feed(Warehouse(spark, root).ic_entries, _months(target_months))


def _staged(spark, root, target_months):
    w = Warehouse(spark, root)
    return w, RC.stage_entries(w.ic_entries, _months(target_months))


def recon_balances(spark: SparkSession, root: str, target_months=None) -> DataFrame:
    """Receivable against payable balances, differences of one cent or more."""
    w, staged = _staged(spark, root, target_months)
    return RC.reconcile_balances(staged, w.account_aliases)


def recon_trade(spark: SparkSession, root: str, target_months=None) -> DataFrame:
    """Sales against the counterparty's purchases, differences of five cents or more."""
    _, staged = _staged(spark, root, target_months)
    return RC.reconcile_trade(staged)


def recon_cashflow(spark: SparkSession, root: str, target_months=None) -> DataFrame:
    """Cash receipts against the counterparty's payments, differences of one cent or more."""
    w, staged = _staged(spark, root, target_months)
    return RC.reconcile_cashflow(staged, w.account_aliases)


def ranked_differences(spark: SparkSession, root: str, target_months=None) -> DataFrame:
    """Balance differences from the largest absolute amount down."""
    return RC.ranked_differences(recon_balances(spark, root, target_months))


def difference_causes(spark: SparkSession, root: str, target_months=None) -> DataFrame:
    """The amounts behind every reported difference that only one side booked, with their entries."""
    w = Warehouse(spark, root)
    entries = RC.cleanse_entries(w.ic_entries, keep=["id"]).where(RC.first_of_months(F.col("date"), _months(target_months)))
    # Both the counts of entries and the three reconciliations read the entries: cleanse them once.
    return RC.difference_causes(reliable_checkpoint(entries), w.account_aliases)


def recon_config(spark: SparkSession, root: str) -> DataFrame:
    """The account alias lookup: one row per account, a missing alias as empty text."""
    return RC.alias_table(Warehouse(spark, root).account_aliases).distinct()


RESULT_TABLES = ("balances", "trade", "cash")


def publish_results(results: DataFrame, target: str, months) -> DataFrame:
    """Replace the months in each of the three result tables under ``target``.

    A result with no rows for a month clears that month; a table is created
    when absent.  Write failures propagate.  Returns the published rows,
    read from the checkpoint the three writes shared.
    """
    batch = reliable_checkpoint(results.withColumn("month", month_start(F.to_date("date"))))

    def write(name: str) -> None:
        replace_period(batch.where(F.col("result") == name), f"{target.rstrip('/')}/{name}", months)

    # The three tables are independent writes of one checkpoint: run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(RESULT_TABLES)) as pool:
        list(pool.map(write, RESULT_TABLES))
    return batch.drop("month")


def recon_publish(spark: SparkSession, root: str, target_months=None, target: str | None = None) -> DataFrame:
    """The three results of the target months in one layout, published to month-partitioned tables.

    Without ``target`` the tables go to a new folder under the session's
    checkpoint root.  Returns the published rows.
    """
    w, entries = _staged(spark, root, target_months)
    # The three reconciliations and the list of months read the entries: cleanse them once.
    staged = reliable_checkpoint(entries)
    results = RC.published_results(
        RC.reconcile_balances(staged, w.account_aliases), RC.reconcile_trade(staged),
        RC.reconcile_cashflow(staged, w.account_aliases))
    months = _months(target_months)
    if months is None:
        months = [r[0] for r in staged.select(month_start("date")).distinct().collect()]
    return publish_results(results, target or scratch_path(spark, "recon-results"), months)


NOTE_KEYS = ("result", "company", "counterparty", "alias", "date", "left_amt", "right_amt", "difference")


def intercompany_recon(spark: SparkSession, root: str, target_months=None, target: str | None = None,
                       submissions: DataFrame | None = None, notes: DataFrame | None = None) -> DataFrame:
    """Stage the entries, reconcile balances, trade and cash flow, and publish the three results.

    ``submissions`` are entries that companies sent in themselves, in the
    layout of the feed; they are reconciled together with it.  ``notes`` hold
    recorded reasons (``diff_reason``) for earlier results; a result that
    still matches its note gets the reason.  The staged entries are written
    to ``<target>/staging`` by month before reconciling; any requested month
    without entries stops the run before anything is written.
    """
    w = Warehouse(spark, root)
    months = _months(target_months)
    out = target or scratch_path(spark, "intercompany-recon")
    entries = w.ic_entries if submissions is None else RC.union_common(w.ic_entries, submissions)
    staged = reliable_checkpoint(RC.stage_entries(entries, months))
    present = [r[0] for r in staged.select(month_start("date")).distinct().collect()]
    empty = sorted(set(months or ()) - set(present))
    if empty or not present:
        raise RC.EmptyFeedError(f"no intercompany entries for {', '.join(map(str, empty)) or 'any month'}")
    replace_period(staged.withColumn("month", month_start("date")), f"{out.rstrip('/')}/staging",
                   months or present)
    staged = spark.read.parquet(f"{out.rstrip('/')}/staging").drop("month")
    if months is not None:
        staged = staged.where(F.col("date").isin(*months))
    results = RC.published_results(
        RC.reconcile_balances(staged, w.account_aliases), RC.reconcile_trade(staged),
        RC.reconcile_cashflow(staged, w.account_aliases))
    if notes is not None:
        results = RC.attach_explanations(results, notes, NOTE_KEYS)
    return publish_results(results, out, months or present)
