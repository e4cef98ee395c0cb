"""Catalog imports of made-up workbooks: repeated headers, stray cells, typed columns and guarded months."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerline.plans import catalog
from ledgerline.plans.reference_sql import reference_sql
from tests.oracle import assert_matches, duck
from tests.test_workbooks import _folder, xlsx

MAPPING = [("表头:Expenses", "Period", "acct_period", "fact_expense", "period"), ("表头:Expenses", "Amount", "exp_amt", "fact_expense", "number"),
           ("表头:Expenses", "Document", "source_no", "fact_expense", "text"), ("表头:Expenses", "Nothing", None, "fact_expense", "text"),
           ("表头:Prices", "Price", "price", "unit_prices", "number"), ("客户", "Amount", "customer", None, None)]


@pytest.fixture
def mapping(spark):
    return spark.createDataFrame(MAPPING, "dimension string, code string, target string, class_1 string, class_2 string")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_imported_cells_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert assert_matches(catalog.catalog_import_rows(spark, root), duck(root), reference_sql("catalog_import_rows")) > 0


def test_months_select_dated_tables_only(spark, sf001):
    rows = catalog.catalog_import_rows(spark, sf001, "2024-01", "2024-02")
    assert {r.month for r in rows.select("month").distinct().collect()} <= {None, dt.date(2024, 1, 1), dt.date(2024, 2, 1)}
    whole = catalog.catalog_import_rows(spark, sf001)
    assert rows.where("month is null").count() == whole.where("month is null").count() > 0


def test_a_folder_becomes_typed_tables(spark, scratch, mapping):
    sheet = [["Document", "Amount", " Period ", "Amount", "Nothing", "Spare"],
             ["D1", "1,250.5000005", 45658, 7, "x", "y", "beyond"], ["D2", "-", "2025/2/1 10:00", None], ["D3", 3, "soon"], [None, None, None]]
    folder = _folder(os.path.join(scratch, "in"), {
        "a.xlsx": xlsx({"Expenses": sheet, "Notes": [["a"], ["b"]]}), "b.xlsx": xlsx({"Prices": [["Price"], [5]]}), "bad.xlsx": b"broken"})
    target = os.path.join(scratch, "out")
    report = {r.table: r for r in catalog.catalog_import(spark, folder, mapping, target).collect()}
    assert {name: r.status for name, r in report.items()} == {
        "fact_expense": "updated", "unit_prices": "updated", "Notes": "ignored", "bad.xlsx": "failed"}
    assert report["fact_expense"].loaded == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    expense = spark.read.parquet(f"{target}/fact_expense")
    assert {(r.source_no, r.exp_amt, r.acct_period) for r in expense.collect()} == {
        ("D1", Decimal("1250.500001"), dt.date(2025, 1, 1)), ("D2", None, dt.date(2025, 2, 1))}
    problems = {(r.problem, r.detail): r.n for r in spark.read.parquet(f"{target}/_problems").where("sheet = 'Expenses'").collect()}
    assert problems == {("beyond the headers", None): 1, ("repeated header", "Amount"): 1, ("unmapped header", "Nothing"): 1,
                        ("unmapped header", "Spare"): 1, ("unreadable value", "Amount"): 1, ("unreadable value", "Period"): 1,
                        ("no readable period", None): 1}
    assert [r.cells[0] for r in spark.read.parquet(f"{target}/_undated").collect()] == ["D3"]

    again = {r.table: r for r in catalog.catalog_import(spark, folder, mapping, target).collect()}
    assert again["fact_expense"].status == "skipped" and spark.read.parquet(f"{target}/fact_expense").count() == 2
    february = catalog.catalog_import(spark, folder, mapping, target, ["2025-02"], replace_existing=True).where("table = 'fact_expense'").first()
    assert february.loaded == [dt.date(2025, 2, 1)] and spark.read.parquet(f"{target}/fact_expense").count() == 2


def test_each_table_reads_only_the_rows_of_its_sheets(spark, scratch, mapping, monkeypatch):
    rows = spark.createDataFrame(
        [(k, "a.xlsx", "Expenses", ["Document", "Period"], [f"D{k}", "2025-01-01"]) for k in range(5)] + [(5, "a.xlsx", " Prices ", ["Price"], ["5"])],
        "row_id long, workbook string, sheet string, headers array<string>, cells array<string>")
    read, typed_table = {}, catalog.K.typed_table

    def counted(placed, table, columns):
        read[table] = placed.count()
        return typed_table(placed, table, columns)

    monkeypatch.setattr(catalog.K, "typed_table", counted)
    catalog.load_catalog(rows, mapping, os.path.join(scratch, "out"))
    assert read == {"fact_expense": 5, "unit_prices": 1}
    assert spark.read.parquet(os.path.join(scratch, "out", "unit_prices")).count() == 1
