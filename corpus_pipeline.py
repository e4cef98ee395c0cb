"""A training corpus from raw documents: quality, repeated lines, near copies, test items, packed sequences."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, jaccard_join, line_dedup, packing, quality
from ledgerline.llm.tables import saved


#: Column with a row's own key.
ROW_KEY = "__row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, as ids may be missing or repeated.  Keys are in the order of the ids.

    Rows read from files are known by their file and their place in it, whichever task reads them.  Other rows are
    numbered and saved with their numbers.
    """
    place = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select("*", place.alias(ROW_KEY))
    except AnalysisException:
        return saved(docs.withColumn(ROW_KEY, F.struct("doc_id", F.monotonically_increasing_id().alias("row"))), "keyed")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= quality.KEEP_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line; a document that only had such lines goes."""
    cleaned = line_dedup.without_repeated_lines(keyed(docs), ROW_KEY)
    return cleaned.where(F.length(F.trim("text")) > 0).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    rows = keyed(docs)
    firsts = jaccard_join.near_duplicates(rows, ROW_KEY).where("doc_id = component_id").select(F.col("doc_id").alias(ROW_KEY))
    return rows.join(firsts, ROW_KEY, "left_semi").select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_items(keyed(docs), items, ROW_KEY).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what is left into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_test_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, each to what the one before it has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
