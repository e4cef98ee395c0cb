"""Worksheet rows as typed cells of catalog tables.

A row holds the headers of its sheet and its cells by position, so repeated headers and cells beyond the last one
are kept.  What a header feeds is a table of its own (sheet, header, table, column and type).  It is small and joins
once per row, as one map for each sheet; all cells of a row are then typed within the row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import MONEY
from ledgerline.functions.amounts import parse_date_text
from ledgerline.functions.periods import in_months, month_start
from ledgerline.functions.text import is_blank, unicode_trim

#: ``code_maps`` dimensions that map headers start with this, followed by the name of the sheet.
HEADER_DIMENSION = "表头:"
#: Day 0 of spreadsheet dates, and the first day number that is no date any more.
SERIAL_EPOCH, SERIAL_END = "1899-12-30", 2958466
#: Staged rows are laid out in so many parts by sheet.
SHEET_PARTS = 64
CELL_COLUMNS = ("table_name", "month", "row_id", "col_no", "column_name", "text_value", "num_value", "date_value")


def header_columns(code_maps: DataFrame) -> DataFrame:
    """What each header feeds: ``sheet_name``, ``header``, ``column``, ``table``, ``kind``, and whether the table is ``dated``.

    Names are trimmed.  Of headers that are the same then, the first by column name counts.
    """
    named = code_maps.where(F.col("dimension").startswith(HEADER_DIMENSION) & F.col("target").isNotNull()
                            & F.col("class_1").isNotNull() & F.col("class_2").isNotNull())
    one = named.groupBy(
        unicode_trim(F.substring("dimension", len(HEADER_DIMENSION) + 1, 1000)).alias("sheet_name"), unicode_trim(F.col("code")).alias("header")).agg(
        F.min(F.struct(F.col("target").alias("column"), F.col("class_1").alias("table"), F.col("class_2").alias("kind"))).alias("feeds"))
    dated = F.max(F.col("kind") == "period").over(Window.partitionBy("table"))
    return one.select("sheet_name", "header", "feeds.*").withColumn("dated", dated)


def sheet_part(sheet: str) -> Column:
    """The part of the staged rows that a sheet belongs to, by its trimmed name."""
    return F.pmod(F.xxhash64(unicode_trim(F.col(sheet))), F.lit(SHEET_PARTS)).cast("int")


def cell_date(value: Column) -> Column:
    """A date from text such as 2025-3-1 or 2025/3/1, with or without a time, or from a spreadsheet's day number."""
    serial = F.when(value.rlike(r"^\d{1,7}(\.\d+)?$"), F.floor(value.try_cast("double")).cast("int"))
    numbered = F.when(serial < SERIAL_END, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial))
    return F.coalesce(parse_date_text(value), numbered)


def placed_rows(rows: DataFrame, code_maps: DataFrame) -> DataFrame:
    """``rows`` with ``placed``, their non-blank cells with position, header, what it feeds and the typed value, and ``month``.

    ``mapped`` tells whether the sheet is in the mapping; ``month`` is the 1st of the first readable period.
    """
    feeds = header_columns(code_maps).groupBy("sheet_name").agg(
        F.map_from_entries(F.collect_list(F.struct("header", F.struct("column", "table", "kind", "dated")))).alias("feeds"))

    def placed(value: Column, place: Column) -> Column:
        header = unicode_trim(F.get("headers", place))
        fed = F.try_element_at("feeds", header)
        text = unicode_trim(value)
        return F.struct(
            (place + 1).alias("col_no"), (place >= F.size("headers")).alias("beyond"), header.alias("header"), value.alias("raw"),
            fed["table"].alias("table_name"), fed["column"].alias("column_name"), fed["kind"].alias("kind"), fed["dated"].alias("dated"),
            F.when(fed["kind"] == "text", value).alias("text_value"),
            F.when(fed["kind"] == "number", F.regexp_replace(text, ",", "").try_cast(MONEY)).alias("num_value"),
            F.when(fed["kind"].isin("date", "period"), cell_date(text)).alias("date_value"))

    joined = rows.join(feeds, unicode_trim(F.col("sheet")) == F.col("sheet_name"), "left")
    found = joined.withColumn("placed", F.filter(F.transform("cells", placed), lambda cell: ~is_blank(cell["raw"])))
    period = F.filter("placed", lambda cell: (cell["kind"] == "period") & cell["date_value"].isNotNull())
    return found.select(*rows.columns, "placed", F.col("feeds").isNotNull().alias("mapped"),
                        month_start(F.get(period, F.lit(0))["date_value"]).alias("month"))


def imported_cells(placed: DataFrame, months=None) -> DataFrame:
    """One row per cell under a mapped header, for the rows of the given months and of tables without a period."""
    cells = placed.select("row_id", F.col("month").alias("_month"), F.inline(
        F.filter("placed", lambda cell: cell["table_name"].isNotNull())))
    kept = cells.where(~F.col("dated") | in_months("_month", months))
    return kept.withColumn("month", F.when(F.col("dated"), F.col("_month"))).select(*CELL_COLUMNS)


def undated_rows(placed: DataFrame) -> DataFrame:
    """Rows of dated tables without a readable period, as they came."""
    dated = F.exists("placed", lambda cell: F.coalesce(cell["dated"], F.lit(False)))
    return placed.where(dated & F.col("month").isNull()).drop("placed", "mapped", "month")


def import_problems(placed: DataFrame) -> DataFrame:
    """What an import leaves out or cannot place, counted by ``problem``, ``sheet`` and ``detail``.

    Counted are rows of unmapped sheets, cells under unmapped headers, cells beyond the headers, cells that repeat a
    column within their row, unreadable values, and rows without a readable period.
    """
    def issue(problem: str, detail: Column) -> Column:
        return F.struct(F.lit(problem).alias("problem"), detail.alias("detail"))

    text = F.lit(None).cast("string")
    fed = F.filter("placed", lambda cell: cell["table_name"].isNotNull())
    repeated = F.filter(fed, lambda cell, place: F.array_position(F.transform(fed, lambda c: c["column_name"]), cell["column_name"]) <= place)
    unread = F.filter(fed, lambda cell: F.coalesce(cell["text_value"], cell["num_value"].cast("string"), cell["date_value"].cast("string")).isNull())
    dated = F.exists(fed, lambda cell: cell["dated"])
    none = F.array().cast("array<struct<problem: string, detail: string>>")
    issues = F.when(~F.col("mapped"), F.array(issue("unmapped sheet", text))).otherwise(F.concat(
        F.transform(F.filter("placed", lambda cell: cell["beyond"]), lambda _: issue("beyond the headers", text)),
        F.transform(F.filter("placed", lambda cell: ~cell["beyond"] & cell["table_name"].isNull()), lambda cell: issue("unmapped header", cell["header"])),
        F.transform(repeated, lambda cell: issue("repeated header", cell["header"])),
        F.transform(unread, lambda cell: issue("unreadable value", cell["header"])),
        F.when(dated & F.col("month").isNull(), F.array(issue("no readable period", text))).otherwise(none)))
    return placed.select("sheet", F.inline(issues)).groupBy("problem", "sheet", "detail").agg(F.count("*").alias("n"))


def typed_table(placed: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """One catalog table with a typed column for each entry of ``columns`` (name: kind), and where each row came from.

    Of cells that feed one column of a row, the first counts; ``import_problems`` counts the others.
    """
    values = {"text": "text_value", "number": "num_value", "date": "date_value", "period": "date_value"}
    mine = F.filter("placed", lambda cell: cell["table_name"] == table)
    rows = placed.select("workbook", "row_id", "month", mine.alias("mine")).where(F.size("mine") > 0)

    def first(name: str) -> Column:
        return F.get(F.filter("mine", lambda cell: cell["column_name"] == name), F.lit(0))

    return rows.select("workbook", "row_id", *[first(name)[values[kind]].alias(name) for name, kind in columns.items()],
                       F.col("month").alias("import_month"))
