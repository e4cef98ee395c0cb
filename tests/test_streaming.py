"""Streaming jobs: late rows update earlier months and restarts never double count."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.streaming import expense_totals as ET
from ledgerline.streaming import recon_intake as RI
from ledgerline.streaming.sources import parquet_stream
from tests.oracle import assert_matches, duck


def _split_into_files(spark, root, table, folder, parts):
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    # Rows arrive in an order unrelated to their month: one file per hash bucket of the row.
    bucketed = df.withColumn("_b", F.abs(F.xxhash64(*df.columns)) % parts)
    for b in range(parts):
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{b}"))
    return df.schema


def _move_in(folder, part, source):
    for name in os.listdir(os.path.join(source, f"part{part}")):
        if name.endswith(".parquet"):
            os.link(os.path.join(source, f"part{part}", name), os.path.join(folder, f"p{part}-{name}"))


def test_expense_totals_survive_restart(spark, sf001, scratch):
    staging = os.path.join(scratch, "staging")
    schema = _split_into_files(spark, sf001, "expense_docs", staging, 4)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    sink, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    for first in (0, 1):
        _move_in(inbox, first, staging)
    ET.start_expense_totals(parquet_stream(spark, inbox, schema), sink, ckpt).awaitTermination()
    partial = ET.current_totals(spark, sink).count()
    assert partial > 0
    # Restart from the saved progress after more (partly late) files arrive.
    for later in (2, 3):
        _move_in(inbox, later, staging)
    ET.start_expense_totals(parquet_stream(spark, inbox, schema), sink, ckpt).awaitTermination()
    ET.start_expense_totals(parquet_stream(spark, inbox, schema), sink, ckpt).awaitTermination()
    sql = ("SELECT unique_lvl, date_trunc('month', acct_period)::DATE AS month, "
           "CAST(sum(exp_amt) AS DECIMAL(38,6)) AS exp_amt, count(*) AS n_rows FROM expense_docs GROUP BY ALL")
    assert_matches(ET.current_totals(spark, sink), duck(sf001), sql)


def test_recon_intake_exactly_once(spark, sf001, scratch):
    staging = os.path.join(scratch, "staging")
    schema = _split_into_files(spark, sf001, "ic_entries", staging, 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    sink, ckpt = os.path.join(scratch, "intake"), os.path.join(scratch, "ckpt")
    _move_in(inbox, 0, staging)
    RI.start_recon_intake(parquet_stream(spark, inbox, schema, 1), sink, ckpt).awaitTermination()
    for later in (1, 2):
        _move_in(inbox, later, staging)
    RI.start_recon_intake(parquet_stream(spark, inbox, schema, 1), sink, ckpt).awaitTermination()
    RI.start_recon_intake(parquet_stream(spark, inbox, schema, 1), sink, ckpt).awaitTermination()
    out = RI.staged_intake(spark, sink)
    kept = duck(sf001).execute(
        "SELECT count(*) FROM ic_entries WHERE major_cat IS NOT NULL AND "
        "regexp_replace(major_cat, '^[\\s\\pZ\\x{0085}]+|[\\s\\pZ\\x{0085}]+$', '', 'g') <> ''").fetchone()[0]
    assert out.count() == kept
    assert out.select("id").distinct().count() == kept
