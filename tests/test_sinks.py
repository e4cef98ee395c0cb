"""Period-safe writes: replacement, guarded loads, refreshes, appends and reruns."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.recon import attach_explanations
from ledgerline.sources import sinks

SCHEMA = "doc string, amount decimal(24,6), month date"
JAN, FEB, MAR = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)


def table(spark, path):
    return sorted((r.doc, r.amount, r.month) for r in spark.read.parquet(path).collect())


@pytest.fixture
def target(spark, scratch):
    path = os.path.join(scratch, "target")
    spark.createDataFrame([("a", D(1), JAN), ("b", D(2), FEB), ("c", D(3), MAR)], SCHEMA) \
        .write.partitionBy("month").parquet(path)
    return path


def test_replace_period_clears_requested_empty_month(spark, target):
    batch = spark.createDataFrame([("a2", D(10), JAN), ("x", D(99), MAR)], SCHEMA)
    cleared = sinks.replace_period(batch, target, [JAN, FEB])
    assert cleared == [FEB]
    assert table(spark, target) == [("a2", D(10), JAN), ("c", D(3), MAR)]


def test_replace_period_rerun_is_stable(spark, target):
    batch = spark.createDataFrame([("a2", D(10), JAN), ("a2", D(10), JAN)], SCHEMA)
    sinks.replace_period(batch, target, [JAN, FEB])
    first = table(spark, target)
    sinks.replace_period(batch, target, [JAN, FEB])
    assert table(spark, target) == first == [("a2", D(10), JAN), ("a2", D(10), JAN), ("c", D(3), MAR)]


def test_replace_period_creates_missing_table(spark, scratch):
    path = os.path.join(scratch, "new")
    sinks.replace_period(spark.createDataFrame([("a", D(1), JAN)], SCHEMA), path, [JAN])
    assert table(spark, path) == [("a", D(1), JAN)]


def test_guarded_load_keeps_history_for_empty_batch(spark, target):
    empty = spark.createDataFrame([], SCHEMA)
    report = sinks.guarded_load(empty, target, [FEB], replace_existing=True)
    assert not report.updated and report.skipped == [FEB]
    assert table(spark, target) == [("a", D(1), JAN), ("b", D(2), FEB), ("c", D(3), MAR)]


def test_guarded_load_skips_loaded_months_unless_replacing(spark, target):
    batch = spark.createDataFrame([("b2", D(20), FEB), ("d", D(4), dt.date(2025, 4, 1))], SCHEMA)
    report = sinks.guarded_load(batch, target, [FEB, dt.date(2025, 4, 1)], replace_existing=False)
    assert report.loaded == [dt.date(2025, 4, 1)] and report.skipped == [FEB]
    assert ("b", D(2), FEB) in table(spark, target)
    report = sinks.guarded_load(batch, target, [FEB], replace_existing=True)
    assert report.loaded == [FEB]
    rows = table(spark, target)
    assert ("b2", D(20), FEB) in rows and ("b", D(2), FEB) not in rows


def test_full_refresh_skips_empty_batch(spark, scratch):
    path = os.path.join(scratch, "dim")
    assert sinks.full_refresh(spark.createDataFrame([("u", "X")], "unit string, line string"), path)
    assert not sinks.full_refresh(spark.createDataFrame([], "unit string, line string"), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("u", "X")]
    assert sinks.full_refresh(spark.createDataFrame([("v", "Y")], "unit string, line string"), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("v", "Y")]


def test_append_keeps_existing_rows(spark, scratch):
    path = os.path.join(scratch, "rates")
    batch = spark.createDataFrame([("X", D("0.5"))], "line string, rate decimal(13,10)")
    sinks.append_rows(batch, path)
    sinks.append_rows(batch, path)
    assert spark.read.parquet(path).count() == 2


def test_replace_version_leaves_other_batches(spark, scratch):
    path = os.path.join(scratch, "budget")
    schema = "item string, amt decimal(24,6), report_date date, version string"
    sinks.replace_version(spark.createDataFrame([("a", D(1), JAN, "v1"), ("b", D(2), FEB, "v1")], schema), path)
    sinks.replace_version(spark.createDataFrame([("a", D(5), JAN, "v1")], schema), path)
    rows = sorted((r.item, r.amt, r.report_date) for r in spark.read.parquet(path).collect())
    assert rows == [("a", D(5), JAN), ("b", D(2), FEB)]


def test_stopped_run_then_rerun_equals_clean_run(spark, target, scratch):
    # A run that stopped after replacing January only, then the full rerun.
    batch = spark.createDataFrame([("a2", D(10), JAN), ("b2", D(20), FEB)], SCHEMA)
    sinks.replace_period(batch.where(F.col("month") == JAN), target, [JAN])
    sinks.replace_period(batch, target, [JAN, FEB, MAR])
    clean = os.path.join(scratch, "clean")
    spark.read.parquet(target).limit(0).write.partitionBy("month").parquet(clean)
    sinks.replace_period(batch, clean, [JAN, FEB, MAR])
    assert table(spark, target) == table(spark, clean) == [("a2", D(10), JAN), ("b2", D(20), FEB)]


def test_replace_period_with_an_empty_first_month(spark, scratch):
    """A table whose first batch is empty can be read, and the month loaded again."""
    path = f"{scratch}/empty-first"
    rows = spark.createDataFrame([(dt.date(2025, 1, 1), 5)], "month date, amount int")
    assert sinks.replace_period(rows.limit(0), path, ["2025-01"]) == [dt.date(2025, 1, 1)]
    assert spark.read.parquet(path).count() == 0
    sinks.replace_period(rows, path, ["2025-01"])
    assert [(r.month, r.amount) for r in spark.read.parquet(path).collect()] == [(dt.date(2025, 1, 1), 5)]


def test_explanations_match_padded_names(spark):
    results = spark.createDataFrame([("A ", 1), ("B", 2)], "company string, difference int")
    notes = spark.createDataFrame([(" A", 1, "timing"), ("B", 3, "old")], "company string, difference int, diff_reason string")
    found = attach_explanations(results, notes, ["company", "difference"]).collect()
    assert {(r.company, r.diff_reason) for r in found} == {("A ", "timing"), ("B", None)}


def test_a_stopped_replacement_leaves_the_old_table(spark, scratch):
    table = "switched_table"
    sinks.switch_table(spark.range(3), table, scratch)
    broken = spark.range(5).select(F.raise_error(F.lit("stopped on purpose")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        sinks.switch_table(broken, table, scratch)
    assert spark.table(table).count() == 3
    sinks.switch_table(spark.range(7), table, scratch)
    assert spark.table(table).count() == 7
    spark.sql(f"DROP TABLE {table}")


def test_the_last_expected_partition_does_not_start_a_sort(spark):
    limit = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(limit)
    with sinks.open_partitions(spark, 16):
        assert int(spark.conf.get(limit)) > 16
    assert spark.conf.get(limit) == before
