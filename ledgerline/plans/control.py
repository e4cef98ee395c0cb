"""Jobs for management control: profit trend, working capital, allocation leaks and expense control."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config as C
from ledgerline.functions.periods import in_months, month_start, resolve_months, year_to_date
from ledgerline.operators import budget as B
from ledgerline.operators import control as K
from ledgerline.operators import ledgers as L
from ledgerline.operators import statements as S
from ledgerline.operators.comparisons import month_totals
from ledgerline.operators.transforms import account_scope
from ledgerline.plans.publish import publish_months, published_months
from ledgerline.plans.statements import posted_line_ledger
from ledgerline.session import scratch_path
from ledgerline.sources.tables import Warehouse


def profit_trend(spark: SparkSession, root: str) -> DataFrame:
    """Gross, operating and net profit of each line by month, with the usual comparisons."""
    totals = month_totals(S.line_rows(posted_line_ledger(Warehouse(spark, root), None)), "bus_line")
    path = scratch_path(spark, "line-totals")
    totals.write.parquet(path)
    return K.profit_trend(spark.read.parquet(path))


def working_capital(spark: SparkSession, root: str, start_month=None, end_month=None, target: str | None = None) -> DataFrame:
    """Receivables, inventory and inventory in transit that each business line ties up per month.

    Replaces the months in the three allocated balance tables under ``target`` (a new scratch folder when omitted), and
    lists there, as ``rule_checks``, the documents whose rules do not total 1.
    """
    w, months = Warehouse(spark, root), resolve_months(start_month, end_month)
    out = (target or scratch_path(spark, "balances")).rstrip("/")
    L.rate_check(L.rules_of(w.alloc_rules, [C.CLASS_RECEIVABLE]).unionByName(L.stock_rules(w.stock_docs))).write.mode("overwrite").parquet(
        f"{out}/rule_checks")
    ledgers = {
        "receivable": L.allocate_receivables(w.receivable_docs, w.alloc_rules, w.org_units, months),
        "inventory": L.allocate_inventory(w.stock_docs, w.org_units, months),
        "in_transit": L.allocate_in_transit(w.stock_docs, w.org_units, months)}
    for name, rows in ledgers.items():
        publish_months(rows, f"{out}/bus_{name}", "acct_period", months)
    return K.working_capital({name: published_months(rows, f"{out}/bus_{name}", "acct_period", months) for name, rows in ledgers.items()})


def allocation_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the six ledgers whose allocation lost or doubled amounts."""
    w = Warehouse(spark, root)
    stock = w.stock_docs

    def rows(df: DataFrame, date: str, amount: str) -> DataFrame:
        return df.select("source_no", F.col(date).alias("date"), F.col(amount).alias("amt"))

    revenue = L.revenue_lines(w.revenue_docs, w.alloc_rules, w.org_units).where(F.col("prim_subj") == C.ACC_REVENUE)
    return K.allocation_leaks({
        "revenue": (rows(w.revenue_docs, "acct_period", C.REVENUE_AMOUNT), rows(revenue, "acct_period", "mo_amt")),
        "expense": (rows(w.expense_docs, "acct_period", "exp_amt"),
                    rows(L.expense_lines(w.expense_docs, w.alloc_rules, w.org_units), "acct_period", "exp_amt")),
        "other": (rows(account_scope(w.pnl_docs, "allocation"), "date", "mo_amt"),
                  rows(L.other_pnl_ledger(w.pnl_docs, w.alloc_rules, w.org_units), "date", "mo_amt")),
        "receivable": (rows(w.receivable_docs, "acct_period", "ar_balance"),
                       rows(L.allocate_receivables(w.receivable_docs, w.alloc_rules, w.org_units), "acct_period", "ar_balance")),
        "inventory": (rows(stock.where(F.col("class") == C.CLASS_INVENTORY), "acct_period", "ref_amt"),
                      rows(L.allocate_inventory(stock, w.org_units), "acct_period", "ref_amt")),
        "in_transit": (rows(stock.where(F.col("class") == C.CLASS_IN_TRANSIT), "acct_period", "order_amount"),
                       rows(L.allocate_in_transit(stock, w.org_units), "acct_period", "order_amount"))})


def expense_control(spark: SparkSession, root: str, year: int = 2025, version: str = "B2501", target: str | None = None) -> DataFrame:
    """Each unit's spending against its expense budget, by account and nature, month by month.

    Plan rows without a target are listed by dimension in ``unmapped_plan`` under ``target``, and those without a
    readable month in ``undated_plan``.
    """
    w, out = Warehouse(spark, root), (target or scratch_path(spark, "expense-control")).rstrip("/")
    mapped = B.map_codes(B.extract_plan(w.plan_lines, str(year), version, ["expense"]), w.code_maps)
    unmapped = mapped.withColumn("missed", F.array_compact(F.array(
        *[F.when(F.col(f"{name}.target").isNull(), F.lit(name)) for name in B.FEED_DIMENSIONS["expense"]])))
    unmapped.select("plan_id", F.explode("missed").alias("dimension"), "org_code", "expense_key").write.mode("overwrite").parquet(f"{out}/unmapped_plan")
    mapped.where("date is null").drop("missed", *B.DIMENSIONS).write.mode("overwrite").parquet(f"{out}/undated_plan")
    plan = mapped.where("date is not null").select(
        F.col("org.target").alias("unit"), F.substring("expense.target", 1, 4).alias("account"), F.col("expense.class_1").alias("item"),
        F.col("date").alias("month"), "amt")
    spent = w.expense_docs.where(in_months("acct_period", year_to_date(year, 12))).select(
        F.col("unique_lvl").alias("unit"), F.col("prim_subj").alias("account"), F.col("exp_item_code").alias("item"),
        month_start("acct_period").alias("month"), F.col("exp_amt").alias("amt"))
    return K.expense_control(plan, spent, w.expense_items)
