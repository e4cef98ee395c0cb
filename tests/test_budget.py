"""Budgets from the planning feeds: mapped amounts, misses, published batches and the mid-year splice."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import budget as B
from ledgerline.plans import budget
from ledgerline.plans.reference_sql import reference_sql
from ledgerline.sources.tables import Warehouse
from tests.oracle import assert_matches, duck

JOBS = ("budget_extract", "expense_budget", "income_budget", "headcount_budget", "volume_budget", "profit_budget", "rate_budget")


@pytest.mark.parametrize("name", JOBS)
def test_budget_matches_sql(spark, sf001, name):
    assert assert_matches(getattr(budget, name)(spark, sf001), duck(sf001), reference_sql(name)) > 0


def test_the_first_failing_dimension_is_exported_whole(spark, scratch):
    """Codes are made up: an unknown product comes after an org without a target, in the order of the lookups."""
    plan = spark.createDataFrame(
        [("income", "KH1", "BA1", "Z1", "CP1", 1), ("income", "KH1", "BA1", "Z2", "CP1", 2), ("income", "KH1", "BA1", "Z3", "CP9", 3),
         ("rates", None, "x", None, None, 4)], "feed string, cust_code string, ind_code string, org_code string, prod_code string, amt int"
    ).withColumns({"expense_key": F.lit(None).cast("string"), "prod_name": F.lit(None).cast("string")})
    maps = spark.createDataFrame([("客户", "KH1", "c"), ("指标", "BA1", "i"), ("组织", "Z1", "u"), ("组织", "Z2", None), ("产品", "CP1", None)],
                                 "dimension string, code string, target string").withColumns({"class_1": F.lit("x"), "class_2": F.lit("y")})
    with pytest.raises(B.UnmappedCodesError) as failure:
        B.strict_mapping(plan, maps, scratch)
    assert failure.value.dimension == "org" and failure.value.path == f"{scratch}/unmapped_org"
    assert {r.org_code for r in spark.read.option("header", True).csv(failure.value.path).collect()} == {"Z2", "Z3"}
    mapped = B.strict_mapping(plan.where("org_code = 'Z1' or feed = 'rates'"), maps)
    assert {(r.amt, r.org and r.org.target) for r in mapped.collect()} == {(1, "u"), (4, None)}


def test_a_revision_with_unknown_orgs_is_rejected(spark, sf001, odd):
    for root in (sf001, odd):
        known = {r.code for r in Warehouse(spark, root).code_maps.where("dimension = '组织' and target is not null").collect()}
        rejected = budget.reject_export(spark, root)
        assert rejected.count() > 0 and (root == odd or not {r.org_code for r in rejected.collect()} & known)


def test_published_budgets_keep_every_planned_amount(spark, sf001, scratch):
    rows = budget.annual_budget(spark, sf001, target=scratch)
    assert {r.table: r["count"] for r in rows.groupBy("table").count().collect()} == {
        budget.BUDGET_TABLES[r.feed]: r["count"] for r in budget.budget_extract(spark, sf001).groupBy("feed").count().collect()}
    total, profit = rows.count(), rows.where("table = 'bud_profit'").count()
    report = budget.budget_update(spark, sf001, target=scratch)
    assert report.agg(F.sum("rows")).first()[0] == total
    assert spark.read.parquet(os.path.join(scratch, "bud_profit")).count() == profit
    with pytest.raises(ValueError, match="budget_type"):
        budget.budget_update(spark, sf001, "weekly")


def test_a_forecast_joins_actuals_and_plan_in_july(spark, sf001):
    rows = budget.midyear_forecast(spark, sf001)
    months = {r.table: r.months for r in rows.groupBy("table").agg(F.collect_set(F.month("date")).alias("months")).collect()}
    assert {*months["bud_expense"]} == {*range(1, 13)} and months["bud_bus_shared_rate"] == []
    plans = Warehouse(spark, sf001).plan_lines.where("feed = 'volume_actual' and year = '2025' and period rlike '^[1-6]月份$'")
    actual = rows.where("table = 'bud_cash_flow' and date < '2025-07-01'").agg(F.sum("amount")).first()[0]
    assert abs(actual - plans.agg(F.sum("amt")).first()[0] / 100) < Decimal("0.01")
