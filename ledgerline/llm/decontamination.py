"""Search of short test items inside long documents, by size-partitioned MinHash containment.

An item is found in a document when the document holds at least ``containment`` of the item's distinct
word shingles.  An item of n shingles then shares one at least with the document among any
n - ceil(containment * n) + 1 of them; the item's sketch is those with the smallest hashes.  Items are
partitioned by size, since the smallest hashes of a large item are smaller than those of a small one:
each partition has one hash bound, and only a document's hashes below the bound are looked up there.
No pair above the threshold is missed, and every candidate is verified on whole shingle sets.

Documents are read once and never shuffled.  The items' shingles travel to the executors in blocks of
at most ``block_shingles`` hashes, whatever the size of the item table, one pass for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerline.llm.text_arrays import SHINGLE_WORDS, Words, shingle_sets, shingles, slices, words

CONTAINMENT = 0.75
BLOCK_SHINGLES = 1_000_000


def needed(n: int | np.ndarray, containment: float):
    """Shared shingles that an item of ``n`` needs; exact for thresholds of two decimals."""
    return -(-n * round(containment * 100) // 100)


class ItemIndex:
    """Sketches and whole shingle sets of one block of items, ready for lookups by sorted hash."""

    def __init__(self, sets: list[tuple[int, np.ndarray]], containment: float) -> None:
        """``sets``: shingle width and sorted distinct hashes of each item."""
        self.sizes = np.array([len(hashes) for _, hashes in sets], np.int64)
        self.required = needed(self.sizes, containment)
        self.partitions = []
        by_size: dict[tuple[int, int], list[int]] = {}
        for k, (width, hashes) in enumerate(sets):
            by_size.setdefault((width, len(hashes).bit_length()), []).append(k)
        for (width, _), members in sorted(by_size.items()):
            sketch = np.concatenate([sets[k][1][: self.sizes[k] - self.required[k] + 1] for k in members])
            whole = np.concatenate([sets[k][1] for k in members])
            owner = np.repeat(members, self.sizes[members])
            order = np.argsort(whole, kind="stable")
            self.partitions.append((width, sketch.max(), np.unique(sketch), whole[order], owner[order]))

    def search(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, item (as indexed) and shared shingles of each pair at or above the threshold."""
        docs, items, shared = [], [], []
        runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for width, bound, sketch, whole, owner in self.partitions:
            if width not in runs:
                hashes, at = shingles(found, width)
                full = found.counts[at] >= width
                runs[width] = hashes[full], at[full]
            hashes, at = runs[width]
            low = np.flatnonzero(hashes <= bound)
            place = np.minimum(np.searchsorted(sketch, hashes[low]), len(sketch) - 1)
            candidates = np.unique(at[low[sketch[place] == hashes[low]]])
            if not len(candidates):
                continue
            chosen = np.isin(at, candidates)
            hashes, at = hashes[chosen], at[chosen]
            first, last = np.searchsorted(whole, hashes, "left"), np.searchsorted(whole, hashes, "right")
            hits = last - first
            entry = np.repeat(first, hits) + np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
            triples = np.unique(np.stack([np.repeat(at, hits), owner[entry], whole[entry].view(np.int64)]), axis=1)
            pairs, count = np.unique(triples[:2], axis=1, return_counts=True)
            enough = count >= self.required[pairs[1]]
            docs.append(pairs[0][enough])
            items.append(pairs[1][enough])
            shared.append(count[enough])
        none = np.empty(0, np.int64)
        return (np.concatenate([none, *docs]), np.concatenate([none, *items]), np.concatenate([none, *shared]))


def _item_blocks(items: DataFrame, block_shingles: int) -> Iterator[tuple[list, list[tuple[int, np.ndarray]]]]:
    """Ids and (width, shingle set) of the items, in bounded blocks; the driver holds one block at a time."""
    ids, sets, held = [], [], 0
    for item_id, text in items.toLocalIterator():
        found = words(pa.array([text], pa.string()))
        if not len(found.hashes):
            continue
        width = min(SHINGLE_WORDS, len(found.hashes))
        hashes, _ = shingle_sets(found, width)
        if sets and held + len(hashes) > block_shingles:
            yield ids, sets
            ids, sets, held = [], [], 0
        ids.append(item_id)
        sets.append((width, hashes))
        held += len(hashes)
    if sets:
        yield ids, sets


def contained_items(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text: str = "text", containment: float = CONTAINMENT,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Every (document, item) pair whose document holds ``containment`` of the item's shingles or more.

    Returns ``doc_id``, ``item_id``, ``n_shared`` (distinct shingles) and ``containment``.  Shingles are
    five words, lower-cased; an item of fewer words is searched as one phrase.  Null and empty texts
    match nothing, repeated rows match each on their own, and other columns are not read.  Without
    items or documents the result is empty.
    """
    spark = documents.sparkSession
    schema = T.StructType([
        T.StructField("doc_id", documents.schema[doc_id].dataType),
        T.StructField("item_id", items.schema[item_id].dataType),
        T.StructField("n_shared", T.LongType()), T.StructField("containment", T.DoubleType())])
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def search(ids: list, sets: list[tuple[int, np.ndarray]]) -> DataFrame:
        shipped = spark.sparkContext.broadcast((ids, ItemIndex(sets, containment)))
        arrow_schema = to_arrow_schema(schema)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, index = shipped.value
            item_ids = pa.array(ids, arrow_schema.field("item_id").type)
            for batch in batches:
                for part in slices(batch):
                    docs, items, shared = index.search(words(part.column("text")))
                    if len(docs):
                        yield pa.RecordBatch.from_arrays([
                            part.column("doc_id").take(pa.array(docs)), item_ids.take(pa.array(items)),
                            pa.array(shared, pa.int64()), pa.array(shared / index.sizes[items])], schema=arrow_schema)

        return rows.mapInArrow(match, schema)

    parts = [search(ids, sets) for ids, sets in _item_blocks(items.select(item_id, text), block_shingles)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def without_items(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents in which no item is found, with all their columns."""
    found = contained_items(documents, items, doc_id=doc_id, **options).select(F.col("doc_id").alias("__found"))
    return documents.join(found, documents[doc_id] == found["__found"], "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items: one row per document and item, with the share found."""
    return contained_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
