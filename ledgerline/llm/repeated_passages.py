"""Removal of repeated passages from a corpus, by prefix-free parsing.

A rolling hash over ``TRIGGER`` bytes parses every text into phrases: each possible start of a passage belongs
to the trigger with the smallest hash inside the passage, and starts in a row with the same trigger form a
phrase.  Equal passages therefore lie in phrases with equal triggers, wherever the text around them differs.

* The dictionary holds each phrase with the bytes that its passages reach.  A phrase that occurred before in
  corpus order (document, then place) is repeated as a whole; highly repetitive text ends here.
* Phrases that differ but share a trigger may still share passages.  They are cut into blocks of ``BLOCK`` starts,
  counted from the trigger, and compared in the same way by the bytes common to a block's passages.
* Only blocks that differ but share those bytes are compared passage by passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved
from ledgerline.llm.text_arrays import BYTE_VALUE, POWERS, mix, slices, text_bytes

PASSAGE = 100
TRIGGER = 32
BLOCK = 8
#: Texts are parsed in stretches of so many starts, so memory does not grow with the text.
STRETCH = 1 << 20


def _prefix_sums(raw: np.ndarray) -> np.ndarray:
    up, _ = POWERS.upto(len(raw))
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[raw] * up)))


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges, equal for equal bytes wherever they stand."""
    _, down = POWERS.upto(len(sums))
    return mix((sums[end] - sums[start]) * down[start])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1: width - 1 + n])


def _packed(first: np.ndarray, lead: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Starts in a row as one number that sorts by the first: its place, the bytes from there to the trigger, and how many follow."""
    return first.astype(np.int64) << 14 | lead.astype(np.int64) << 7 | more.astype(np.int64)


def _unpacked(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return places >> 14, places >> 7 & 127, places & 127


def phrases(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigger hash, phrase hash and packed starts of every phrase of a text (fewer than PASSAGE bytes: none)."""
    found = []
    for begin in range(0, len(raw) - PASSAGE + 1, STRETCH):
        part = raw[begin: begin + STRETCH + PASSAGE - 1]
        sums = _prefix_sums(part)
        at = np.arange(len(part) - TRIGGER + 1)
        trigger = _hashes(sums, at, at + TRIGGER)
        # The place breaks ties in favour of the first; 24 bits hold a stretch.
        least = _sliding_min(trigger >> np.uint64(24) << np.uint64(24) | at.astype(np.uint64), PASSAGE - TRIGGER + 1)
        anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        content = _hashes(sums, first, last + PASSAGE) + (last - first).astype(np.uint64)
        found.append((trigger[anchor[first]], content, _packed(first + begin, anchor[first] - first, last - first)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (
        np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))


def _parts(documents: pa.Array, row: np.ndarray, core: np.ndarray, content: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Parts of texts; of equal ones only the first in corpus order."""
    rank = pc.rank(documents, null_placement="at_start", tiebreaker="dense").to_numpy()
    order = np.lexsort((place, rank[row]))
    order = order[np.unique(content[order], return_index=True)[1]]
    return pa.RecordBatch.from_arrays([
        documents.take(pa.array(row[order])), pa.array(core[order].view(np.int64)), pa.array(content[order].view(np.int64)),
        pa.array(place[order])], ["doc", "core", "content", "place"])


def _parsed(documents: DataFrame, id_type: str) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                raw, offsets = text_bytes(part.column("text"))
                each = [phrases(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                row = np.repeat(np.arange(len(each)), [len(x[0]) for x in each])
                yield _parts(part.column("doc"), row, *(np.concatenate(x) for x in zip(*each, strict=True)))

    return documents.mapInArrow(parse, f"doc {id_type}, core long, content long, place long")


def _with_lists(documents: DataFrame, by_doc: DataFrame, how: str) -> DataFrame:
    """Texts with what was gathered for their ids; null is an id like others."""
    by_doc = by_doc.withColumnRenamed("doc", "of")
    return documents.join(by_doc, documents["doc"].eqNullSafe(by_doc["of"]), how).drop("of")


def _by_document(parts: DataFrame) -> DataFrame:
    return parts.groupBy("doc").agg(F.collect_list("place").alias("places"))


def _cut(documents: DataFrame, parts: DataFrame, id_type: str, width: int) -> DataFrame:
    """``parts`` of the texts as blocks of up to ``width`` starts, counted from the trigger."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                raw, offsets = text_bytes(part.column("text"))
                found = part.column("places")
                row = np.repeat(np.arange(len(part)), found.value_lengths().to_numpy())
                first, lead, more = _unpacked(found.flatten().to_numpy())
                begun = offsets[row] + first
                count = np.maximum(np.minimum(begun + more, offsets[row + 1] - PASSAGE) - begun + 1, 0)
                order = np.argsort(begun, kind="stable")
                row, begun, lead, count = row[order], begun[order], lead[order], count[order]
                for begin in range(0, len(raw), STRETCH):
                    here = slice(*np.searchsorted(begun, [begin, begin + STRETCH]))
                    n = count[here]
                    if not n.sum():
                        continue
                    sums = _prefix_sums(raw[begin: begin + STRETCH + 2 * PASSAGE])
                    owner = np.repeat(np.arange(here.start, here.stop), n)
                    step = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
                    at, ahead = begun[owner] - begin + step, lead[owner] - step
                    block = ahead // width
                    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
                    more = np.diff(new, append=len(at)) - 1
                    start, ahead, nearest = at[new], ahead[new], block[new] * width
                    trigger = start + ahead
                    # All passages of a whole block hold these bytes, so blocks cut short by their phrases compare too.
                    core = _hashes(sums, trigger - nearest, trigger - np.minimum(nearest + width - 1, PASSAGE - TRIGGER) + PASSAGE)
                    content = _hashes(sums, start, start + more + PASSAGE) + more.astype(np.uint64)
                    of = row[owner[new]]
                    yield _parts(part.column("doc"), of, core, content, _packed(start + begin - offsets[of], ahead, more))

    return (_with_lists(documents, _by_document(parts), "inner")
            .mapInArrow(cut, f"doc {id_type}, core long, content long, place long"))


def _firsts(parts: DataFrame) -> DataFrame:
    """The first of equal ``parts`` in corpus order."""
    return parts.groupBy("core", "content").agg(F.min(F.struct("doc", "place")).alias("at")).select("core", "at.*")


def _judged(parts: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """The first of equal ``parts``, and those of them that share their core with different ones."""
    firsts = saved(_firsts(parts), label, "zstd")
    common = firsts.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    shared = saved(firsts.join(common, "core", "left_semi").select("doc", "place"), f"shared-{label}", "zstd")
    return firsts.select("doc", "place"), shared


def _new_passages(documents: DataFrame, edges: DataFrame, id_type: str) -> DataFrame:
    """Where each passage of the starts in ``edges`` (``first`` and how many ``more``) starts for the first time."""
    first, more = F.col("first").cast("long"), F.col("more").cast("long")
    # One by one, passages need no trigger to count from.
    place = F.shiftleft(first, 14).bitwiseOR(F.shiftleft(more, 7)).bitwiseOR(more)
    return _firsts(_cut(documents, edges.select("doc", place.alias("place")), id_type, 1)).select("doc", "place")


def without_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a passage of ``PASSAGE`` bytes that also starts earlier in the corpus.

    Earlier is a smaller id, or the same document and a smaller place; overlaps count, and passages are judged
    on the input.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (start and end of each maximal
    removed run) and ``kept`` (the remaining bytes, which may split a character).  Null and short texts keep
    all they have.  Ids should be unique: rows that share one keep what is new in any of them.
    """
    id_type = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    whole, like = _judged(_parsed(rows, id_type), "phrases")
    blocks, close = _judged(_cut(rows, like, id_type, BLOCK), "blocks")
    passages = saved(_new_passages(rows, close.select("doc", F.shiftright("place", 14).alias("first"), F.col("place").bitwiseAND(127).alias("more")),
                                   id_type), "passages", "zstd")
    # What is new: first phrases and blocks, but of those that share a core only their new parts.  Inverted places are taken back.
    new = whole
    for part in (like.select("doc", F.bitwise_not("place")), blocks, close.select("doc", F.bitwise_not("place")), passages):
        new = new.unionAll(part)
    new = _by_document(new)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                raw, offsets = text_bytes(part.column("text"))
                removed, runs, kept = [], [], []
                for a, b, found in zip(offsets[:-1], offsets[1:], part.column("places"), strict=True):
                    own, size = raw[a:b], max(b - a - PASSAGE + 1, 0)
                    change = np.zeros(size + 1, np.int64)
                    if found.is_valid:
                        places = found.values.to_numpy()
                        step = np.where(places < 0, -1, 1)
                        first, _, more = _unpacked(np.where(places < 0, ~places, places))
                        np.add.at(change, np.minimum(first, size), step)
                        np.add.at(change, np.minimum(first + more + 1, size), -step)
                    # A byte is gone if any of the PASSAGE starts up to it repeats.
                    repeats = np.zeros(b - a + PASSAGE, np.int64)
                    repeats[PASSAGE: PASSAGE + size] = np.cumsum(change)[:-1] <= 0
                    repeats = np.cumsum(repeats)
                    gone = repeats[PASSAGE:] > repeats[:-PASSAGE]
                    edge = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                    removed.append(int(gone.sum()))
                    runs.append([{"start": x, "end": y} for x, y in edge.tolist()])
                    kept.append(own[~gone].tobytes())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                    pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return _with_lists(rows, new, "left").mapInArrow(
        remove, f"doc_id {id_type}, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier passages, with a digest of what remains."""
    cleaned = without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
