"""Packing of documents into training sequences, neighbours in content first.

Hashed word vectors are projected to a few dimensions and ordered along a Hilbert curve, on which near
points are near in space, so documents with similar words share sequences.  Token counts are summed in
that order and the token stream is cut every ``length`` tokens: only the last sequence has padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.order import SIZE_BEFORE, running_totals
from ledgerline.llm.tables import saved
from ledgerline.llm.text_arrays import mix, slices, words
from ledgerline.llm.tokens import WordTokens, read_ranks

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
DIMENSIONS = 4
BITS = 12


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer points, one row each, with coordinates below ``2 ** bits``.

    Working from the top bit down, each bit of the coordinates is first turned by the orientation that the
    higher bits left, then the bits of all coordinates are Gray-decoded into one digit of the key.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            flip = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | x[axis] >> bit & 1
    return key


def content_points(texts: pa.Array) -> np.ndarray:
    """Each text's hashed word counts, projected to ``DIMENSIONS`` and scaled to a grid; no words: the middle."""
    found = words(texts)
    owner, n = found.documents(), len(texts)
    some = np.sqrt(np.maximum(found.counts, 1))
    spread = np.empty((n, DIMENSIONS))
    for axis in range(DIMENSIONS):
        value = (mix(found.hashes + np.uint64(axis + 1)) >> np.uint64(40)).astype(float) / (1 << 23) - 1
        spread[:, axis] = np.bincount(owner, value, minlength=n) / some
    return ((1 + np.tanh(spread / 2)) * ((1 << BITS - 1) - 0.5)).astype(np.int64)


def pack_documents(documents: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Cut all documents into sequences of ``length`` tokens along the curve.

    ``vocabulary`` is the path of a ``.tiktoken`` file that the submitting machine can read.  Each document
    is its tokens and then ``end_token``; a null or empty text is that token alone.  Returns one row per
    piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there).  Repeated
    rows are packed each on their own; equal texts are neighbours.  No documents give no pieces.
    """
    id_type = documents.schema[doc_id].dataType.simpleString()
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokens(ranks.value)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                ids = [encoder.text(t or "", end_token) for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc"), pa.array(hilbert_keys(content_points(texts))), pa.array(ids, pa.binary()),
                    pa.array([len(i) // encoder.width for i in ids], pa.int64())], ["doc", "key", "ids", "n"])

    rows = saved(
        documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
        .mapInArrow(encoded, f"doc {id_type}, key long, ids binary, n long")
        .withColumn("row", F.monotonically_increasing_id()), "tokens", compression="zstd")
    places = running_totals(rows.select("row", "key", "n"), "n", ["key"]).select("row", F.col(SIZE_BEFORE).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, n = (batch.column(c).to_numpy() for c in ("at", "n"))
            first = at // length
            pieces = (at + n - 1) // length - first + 1
            row = np.repeat(np.arange(len(n)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(sequence * length, at[row])
            end = np.minimum((sequence + 1) * length, (at + n)[row])
            start, column = begin - at[row], batch.column("ids")
            ids, current, held = [], -1, None
            for r, a, b in zip(row.tolist(), start.tolist(), (start + end - begin).tolist(), strict=True):
                if r != current:
                    raw = column[r].as_buffer()
                    held, current = np.frombuffer(raw, f"<u{len(raw) // n[r]}"), r
                ids.append(held[a:b].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc").take(pa.array(row)), pa.array(start), pa.array(end - begin), pa.array(ids, pa.binary()),
                pa.array(n[row]), pa.array(sequence), pa.array(begin - sequence * length)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return rows.select("row", "doc", "ids", "n").join(places, "row").select("doc", "ids", "n", "at").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
