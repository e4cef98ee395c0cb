"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import monitoring
from tests.oracle import duck


def test_document_counts_within_five_percent(spark, sf001, odd):
    for root in (sf001, odd):
        got = {(r.unique_lvl, r.month): r.n_docs for r in monitoring.approx_document_counts(spark, root).collect()}
        exact = duck(root).sql(
            "SELECT unique_lvl, date_trunc('month', acct_period)::DATE AS month, count(DISTINCT source_no) "
            "FROM expense_docs GROUP BY ALL").fetchall()
        assert len(got) == len(exact)
        for unit, month, n in exact:
            estimate = got[(unit, month)]
            if n <= 100:
                assert estimate == n
            else:
                assert abs(estimate - n) <= 0.05 * n


def test_document_counts_on_a_large_group(spark):
    # Made-up document numbers: one unit and month holding many distinct documents, plus odd spellings.
    docs = spark.range(20000).select(
        F.lit("unit-a").alias("unique_lvl"), F.lit("2025-01-01").cast("date").alias("acct_period"),
        F.concat(F.lit("DOC"), F.col("id").cast("string")).alias("source_no"))
    odd = spark.createDataFrame([("unit-b", "doc1"), ("unit-b", "DOC1"), ("unit-b", "doc1 ")],
                                "unique_lvl string, source_no string") \
        .withColumn("acct_period", F.lit("2025-01-01").cast("date"))
    from ledgerline.operators.monitoring import approx_document_counts
    out = {r.unique_lvl: r.n_docs for r in approx_document_counts(docs.unionByName(odd)).collect()}
    assert abs(out["unit-a"] - 20000) <= 1000
    assert out["unit-b"] == 3


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    out = monitoring.approx_expense_quantiles(spark, sf001).collect()
    con = duck(sf001)
    for r in out:
        values = sorted(v for (v,) in con.execute(
            "SELECT e.exp_amt FROM expense_docs e JOIN org_units o ON o.unique_lvl = e.unique_lvl "
            "WHERE e.exp_amt IS NOT NULL AND o.bus_line = ?", [r.bus_line]).fetchall())
        n = len(values)
        assert r.n_rows == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
