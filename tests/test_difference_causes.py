"""Causes of intercompany differences: a small made-up case, and the rule that they add up to each difference."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import recon as RC
from ledgerline.plans import recon


def test_equal_amounts_cancel_one_for_one(spark):
    """Made-up sales of A to B and purchases of B from A."""
    entries = [("A", "B", "销售发生额", 1, "10"), ("A", "B", "销售发生额", 2, "10"), ("A", "B", "销售发生额", 3, "7"),
               ("B", "A", "采购发生额", 4, "10"), ("B", "A", "采购发生额", 5, "2.5"), ("B", "A", "采购发生额", 6, "0"),
               ("A", "C", "销售发生额", 7, "5"), ("C", "A", "采购发生额", 8, "5"), ("A", None, "销售发生额", 9, "1")]
    staged = spark.createDataFrame(entries, "co_abbr string, cp_abbr string, major_cat string, id long, amt string").select(
        "*", F.lit("").alias("prim_subj"), F.to_date(F.lit("2025-03-01")).alias("date")).withColumn("amt", F.col("amt").cast("decimal(24,6)"))
    aliases = spark.createDataFrame([], "account string, alias string")
    found = {(r.company, r.counterparty, r.amt): (r.left_count, r.right_count, r.open_amt, r.entry_ids)
             for r in RC.difference_causes(staged, aliases).collect()}
    assert found == {
        ("A", "B", Decimal(10)): (2, 1, Decimal(10), [1, 2]), ("A", "B", Decimal(7)): (1, 0, Decimal(7), [3]),
        ("A", "B", Decimal("2.5")): (0, 1, Decimal("-2.5"), [5]), ("A", None, Decimal(1)): (1, 0, Decimal(1), [9])}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_causes_add_up_to_the_differences(spark, request, folder):
    root = request.getfixturevalue(folder)
    totals: dict[tuple, Decimal] = {}
    for r in recon.difference_causes(spark, root).collect():
        key = (r.result, r.company, r.counterparty, r.alias, str(r.date))
        totals[key] = totals.get(key, Decimal(0)) + r.open_amt
        assert len(r.entry_ids) == max(r.left_count, r.right_count) and r.entry_ids == sorted(r.entry_ids)
    reported = {(r.result, r.company, r.counterparty, r.alias, r.date): r.difference for r in recon.recon_publish(spark, root).collect()}
    assert totals.keys() == reported.keys() and reported
    assert all(abs(totals[key] - reported[key]) <= Decimal("0.01") for key in reported)
