"""Steps that the exact joins of shingle sets share.

A document's distinct word shingles are its set, and equal sets are one node with a 64-bit key.  ``documents``
has the columns ``doc`` (an id of any type) and ``text``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved
from ledgerline.llm.text_arrays import mix, shingle_sets, slices, words

#: Shingle frequencies are counted in so many hash cells; a shingle is as common as its cell.
RARITY_CELLS = 1 << 20
#: Size of the map that tells which documents are surely not needed again.
FILTER_BITS = 1 << 25
#: Levels in which the tasks' counts are added up, so that few of them meet on the driver.
TREE_DEPTH = 4


def describe_sets(documents: DataFrame, id_type: str) -> tuple[DataFrame, np.ndarray]:
    """Each document's set size and node, and how often the shingles of each hash cell occur in the corpus.

    One pass gives both: every task adds its counts as a last row, and the counts are summed in a tree.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, total, doc = ["doc", "n", "node", "counts"], np.zeros(RARITY_CELLS, np.int64), None
        for batch in batches:
            for part in slices(batch):
                hashes, _, rows, starts, sizes = _nodes(part)
                total += np.bincount((hashes % np.uint64(RARITY_CELLS)).astype(np.int64), minlength=RARITY_CELLS)
                n, node, doc = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64), part.column("doc")
                n[rows], node[rows] = sizes, _set_keys(hashes, starts, sizes).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array(n), pa.array(node, mask=n == 0), pa.nulls(len(n), pa.binary())], names)
        if doc is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, doc.type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                 pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())], names)

    table = saved(documents.mapInArrow(describe, f"doc {id_type}, n long, node long, counts binary"), "nodes")
    counts = table.where("counts is not null").select("counts").rdd.map(
        lambda row: np.frombuffer(zlib.decompress(row[0]), np.int64))
    return table.where("counts is null").drop("counts"), counts.treeAggregate(
        np.zeros(RARITY_CELLS, np.int64), np.add, np.add, TREE_DEPTH)


def needed(sizes, similarity: float):
    """Shingles that a set of this size shares at least with any that it links to."""
    return -(-sizes * round(similarity * 100) // 100)


def common_share(sizes, slack: float):
    """Pivots that two linked sets, the smaller of this size, have in common at least."""
    return np.maximum((sizes * slack).astype(np.int64), 1)


def _set_keys(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, equal for equal sets."""
    sums = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts) if len(starts) else np.empty(0, np.uint64)
    return mix(sums + sizes.astype(np.uint64))


def _nodes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles and owners of a slice, and for each document with words: its row, first shingle and set size."""
    hashes, owner = shingle_sets(words(part.column("text")))
    rows, starts, sizes = np.unique(owner, return_index=True, return_counts=True)
    return hashes, owner, rows, starts, sizes


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), values.view(np.int64))


def rarest_shingles(documents: DataFrame, counts: np.ndarray, similarity: float, slack: float = 0.0) -> tuple[DataFrame, Broadcast]:
    """The rarest shingles of each node and their places in its order, from its first document in each task.

    Two sets that link share one of these at least, or ``slack`` times the smaller size if that is more.
    The second result is what the tasks share; destroy it once the rows are saved.
    """
    rarity = documents.sparkSession.sparkContext.broadcast(counts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                hashes, owner, _, starts, sizes = _nodes(part)
                keys = _set_keys(hashes, starts, sizes).view(np.int64)
                fresh = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()], bool)
                common = rarity.value[(hashes % np.uint64(RARITY_CELLS)).astype(np.int64)]
                order = np.lexsort((hashes, common, owner))
                reach = np.where(fresh, sizes - needed(sizes, similarity) + common_share(sizes, slack), 0)
                place = np.arange(len(hashes)) - np.repeat(starts, sizes)
                kept = place < np.repeat(reach, sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(keys, reach)), pa.array(np.repeat(sizes, reach)),
                    pa.array(hashes[order][kept].view(np.int64)),
                    pa.array(place[kept])], ["node", "n", "pivot", "place"])

    return documents.select("text").mapInArrow(choose, "node long, n long, pivot long, place long"), rarity


def maybe_among(documents: DataFrame, wanted: DataFrame) -> tuple[DataFrame, Broadcast]:
    """``documents`` without most of those whose id is not in ``wanted``, before they are shuffled for a join.

    The ids set bits in a map of fixed size; a document whose bit is unset is surely not wanted.
    The map is the second result; destroy it once the rows are saved.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[batch.column("key").to_numpy()] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary())], ["bits"])

    key = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    marked = wanted.select(key.alias("key")).mapInArrow(mark, "bits binary").rdd.map(lambda row: np.frombuffer(row[0], np.uint8))
    bits = documents.sparkSession.sparkContext.broadcast(
        marked.treeAggregate(np.zeros(FILTER_BITS // 8, np.uint8), np.bitwise_or, np.bitwise_or, TREE_DEPTH))

    @F.arrow_udf("boolean")
    def marked_key(keys: pa.Array) -> pa.Array:
        at = keys.to_numpy(zero_copy_only=False)
        return pa.array(bits.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 1)

    return documents.where(marked_key(key)), bits


def whole_sets(documents: DataFrame, nodes: DataFrame, id_type: str) -> DataFrame:
    """The whole shingle set of each wanted node (``doc`` is a document that has it)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, _, rows, starts, sizes = _nodes(part)
                yield pa.RecordBatch.from_arrays([
                    part.column("node").take(pa.array(rows)), pa.array(_set_keys(hashes, starts, sizes).view(np.int64)),
                    _lists(hashes, sizes)], ["node", "own", "shingles"])

    among, bits = maybe_among(documents, nodes)
    wanted = among.join(nodes, "doc").select("node", "text")
    sets = saved(wanted.mapInArrow(gather, "node long, own long, shingles array<long>").where("node = own")
                 .select("node", "shingles"), "sets")
    bits.destroy()
    return sets


def measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the exact Jaccard distance and, in whole numbers, both counts behind it."""
    shared = F.size(F.array_intersect("left", "right"))
    return saved(
        pairs.select("a", "b").join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        .select("a", "b", shared.alias("both"), (F.size("left") + F.size("right") - shared).alias("any"))
        .withColumn("distance", 1 - F.col("both") / F.col("any")), "distances")
