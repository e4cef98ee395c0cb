"""Removal of lines that repeat an earlier line, by an exact set-similarity join.

A line is its set of five-word shingles (a shorter line is one shingle), and two lines match at a Jaccard
similarity of ``SIMILARITY`` or more.  Shingles are ordered by rarity in the corpus.  Two matching lines share
one at least of the first n - ceil(similarity * n) + 1 shingles of each, so only those prefixes are joined;
the lengths of both lines and the places of the first shared shingle rule out most of the pairs, and the rest
are verified on whole sets.  Lines with equal sets are one node in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.set_join import describe_sets, measured, rarest_shingles, whole_sets
from ledgerline.llm.tables import saved

SIMILARITY = 0.75


def repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   similarity: float = SIMILARITY) -> DataFrame:
    """Every line that matches an earlier one: ``doc_id``, ``line``, and the first match, ``kept_doc_id`` and ``kept_line``.

    Earlier means a smaller document id, or the same document and a smaller line number (from 0).  Lines
    are compared as they stand in the input, whatever is removed elsewhere.  Lines without words, and null
    and empty texts, are never removed.
    """
    percent = round(similarity * 100)
    id_type = documents.schema[doc_id].dataType.simpleString()
    lines = documents.select(F.col(doc_id).alias("id"), F.posexplode(F.split(F.col(text), "\n")).alias("line", "text")).select(
        F.struct("id", "line").alias("doc"), "text")
    line_type = f"struct<id:{id_type},line:int>"
    table, counts = describe_sets(lines, line_type)
    table = table.where("node is not null")

    cell = Window.partitionBy("pivot")
    chosen, rarity = rarest_shingles(lines, counts, similarity)
    cells = saved(
        chosen.withColumns({"low": F.min("node").over(cell), "high": F.max("node").over(cell)})
        .where("low < high").select("pivot", "node", "n", "place").distinct(), "cells")
    rarity.destroy()
    one, other = cells.alias("one"), cells.alias("other")
    pairs = saved(one.join(other, F.expr(
        f"one.pivot = other.pivot and one.node < other.node"
        f" and 100 * least(one.n, other.n) >= {percent} * greatest(one.n, other.n)"
        f" and {100 + percent} * least(one.n - one.place, other.n - other.place) >= {percent} * (one.n + other.n)")).select(
        F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct(), "pairs")
    nodes = pairs.select("a").unionAll(pairs.select("b")).toDF("node").distinct()
    sample = table.join(nodes, "node").groupBy("node").agg(F.min("doc").alias("doc"))
    links = measured(pairs, whole_sets(lines, sample, line_type)).where(f"100 * both >= {percent} * any").select("a", "b")

    first = table.groupBy("node").agg(F.min("doc").alias("first"))
    linked = links.unionAll(links.select("b", "a")).toDF("node", "match").join(first.toDF("match", "first"), "match").select("node", "first")
    kept = first.unionAll(linked).groupBy("node").agg(F.min("first").alias("kept"))
    return table.join(kept, "node").where("kept < doc").select(
        F.col("doc.id").alias("doc_id"), F.col("doc.line").alias("line"),
        F.col("kept.id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"))


def without_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``documents`` without the lines that repeat an earlier one; every document stays, with all its columns."""
    removed = repeated_lines(documents, doc_id, text, **options).groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_set("line").alias("__lines"))
    left = F.filter(F.split(F.col(text), "\n"), lambda _, line: ~F.array_contains("__lines", line))
    return documents.join(removed, documents[doc_id] == removed["__id"], "left").withColumn(
        text, F.when(F.col("__lines").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))).drop("__id", "__lines")


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the documents that repeat an earlier line, with the line that stays."""
    return repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
