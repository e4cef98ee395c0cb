"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes, so the places where tokens of both end cut a text into groups.  They are the
common elements of two ascending lists.  The shorter list drives an exponential and then binary search into the
longer one, for all its elements at once; the ranks found also give the tokens that each token overlaps.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved
from ledgerline.llm.text_arrays import slices
from ledgerline.llm.tokens import SPLIT, read_ranks

#: Words whose tokens a task remembers; further words are encoded each time.
REMEMBERED = 400_000
#: Token pairs whose counts are broadcast, the most frequent ones (about 70 MB); the others are joined.
SHARED_PAIRS = 4_000_000
#: How the piece vocabulary writes a space; a text that holds it cannot be told from one with a space.
SPACE_MARK = "▁"

_WIDE_SPACE = re.compile(r"\s\s|^\s|\s$")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def split_words(text: str) -> list[str]:
    """Cut at single spaces between other characters, which no token of either vocabulary spans."""
    return _SINGLE_SPACE.split(text) if _WIDE_SPACE.search(text) else text.split(" ")


class WordTokens(dict):
    """Ids of a word with the space before it in both vocabularies, as bytes, and whether both give back its text."""

    def __init__(self, ranks_path: str, pieces_path: str) -> None:
        super().__init__()
        ranks = read_ranks(ranks_path)
        self._bytes_pairs = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self._pieces = pieces.encode
        self.left = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.left[rank] = token
        self.right = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(k) else piece.replace(SPACE_MARK, " ").encode()
                      for k, piece in ((k, pieces.id_to_piece(k)) for k in range(len(pieces)))]

    def __missing__(self, word: str) -> tuple[bytes, bytes, bool]:
        left, right, text = self._bytes_pairs(" " + word), self._pieces(word), (" " + word).encode()
        same = b"".join(map(self.left.__getitem__, left)) == text == b"".join(map(self.right.__getitem__, right))
        tokens = np.array(left, np.int32).tobytes(), np.array(right, np.int32).tobytes(), same
        if len(self) < REMEMBERED:
            self[word] = tokens
        return tokens

    def text(self, text: str | None) -> list[tuple[bytes, bytes, bool]]:
        """The tokens of each word; none for null and empty texts and those that a vocabulary does not give back."""
        if not text or SPACE_MARK in text:
            return []
        found = list(map(self.__getitem__, split_words(text)))
        return found if all(same for _, _, same in found) else []


def gallop(values: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value the number of ``ends`` below it, searched onwards from ``start`` in steps that double.

    ``ends`` is ascending, all before ``start`` are below the value, and its last element is not below any value.
    """
    low, high, step = start.copy(), start.copy(), 1
    beyond = np.flatnonzero(ends[high] < values)
    while len(beyond):
        low[beyond] = high[beyond] + 1
        high[beyond] = np.minimum(high[beyond] + step, len(ends) - 1)
        step *= 2
        beyond = beyond[ends[high[beyond]] < values[beyond]]
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < values[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


class Alignment:
    """Tokens of consecutive texts in both vocabularies, their groups and the pairs that overlap."""

    def __init__(self, words: WordTokens, texts: list[str | None]) -> None:
        found = [words.text(text) for text in texts]
        flat = [word for text in found for word in text]
        sides = [np.frombuffer(b"".join([word[side] for word in flat]), np.int32) for side in (0, 1)]
        counts = [np.fromiter((len(word[side]) for word in flat), np.int64, len(flat)) // 4 for side in (0, 1)]
        word_ends = np.cumsum([0, *map(len, found)])
        self.left, self.right = sides
        #: For each text, how many tokens stand before it.
        self.left_bounds, self.right_bounds = (np.concatenate(([0], np.cumsum(count)))[word_ends] for count in counts)
        ends = [np.cumsum(np.fromiter(map(len, table), np.int64, len(table))[ids])
                for table, ids in zip((words.left, words.right), sides, strict=True)]
        short, long = (0, 1) if len(self.left) <= len(self.right) else (1, 0)
        start = np.repeat(np.cumsum(counts[long]) - counts[long], counts[short])
        rank = gallop(ends[short], ends[long], start) if len(start) else start
        both = ends[long][rank] == ends[short] if len(start) else np.zeros(0, bool)
        first = np.concatenate(([0], (rank + both)[:-1])).astype(np.int64)[: len(rank)]
        width = rank - first + 1
        self._closes = [np.zeros(len(ids), bool) for ids in sides]
        self._closes[short][:] = both
        self._closes[long][rank[both]] = True
        driver = np.repeat(np.arange(len(rank)), width)
        partner = np.arange(len(driver)) - np.repeat(np.cumsum(width) - width, width) + first[driver]
        #: Places in ``left`` and ``right`` of every pair of tokens that share a byte.
        self.links = (driver, partner) if short == 0 else (partner, driver)

    def groups(self) -> np.ndarray:
        """The number of groups of each text."""
        return np.diff(np.concatenate(([0], np.cumsum(self._closes[0])))[self.left_bounds])

    def digests(self) -> list[str]:
        """SHA-256 of the groups of each text written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        ends = [np.flatnonzero(close) + 1 for close in self._closes]
        group = [np.cumsum(close) - close for close in self._closes]
        place = [np.arange(len(self.left)) + np.concatenate(([0], ends[1]))[group[0]],
                 np.arange(len(self.right)) + ends[0][group[1]]]
        size = len(str(max(self.left.max(initial=0), self.right.max(initial=0))))
        written = np.zeros((len(self.left) + len(self.right), size + 1), np.uint8)
        for ids, at, closes, last in zip((self.left, self.right), place, self._closes, b"|;", strict=True):
            numbers = np.arange(ids.max(initial=0) + 1).astype(f"S{size}").view(np.uint8).reshape(-1, size)
            written[at, :size] = numbers[ids]
            written[at, size] = np.where(closes, last, ord(","))
        used = written != 0
        ends = np.concatenate(([0], np.cumsum(used.sum(1))))[self.left_bounds + self.right_bounds]
        text = written[used].tobytes()
        return [hashlib.sha256(text[a: b - 1]).hexdigest() if b > a else "" for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    raw = values.tobytes()
    return pa.array([raw[a:b] for a, b in zip(bounds[:-1] * values.itemsize, bounds[1:] * values.itemsize, strict=True)], pa.binary())


def align(documents: DataFrame, ranks_path: str, pieces_path: str, doc_id: str = "doc_id", text: str = "text",
          shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """How the tokens of two vocabularies fit each other in every text.

    ``ranks_path`` names byte-pair ranks (A, given a space and the text), ``pieces_path`` a piece model (B, which adds
    that space itself).  One row per input row: ``n_a`` and ``n_b`` tokens, ``n_groups`` between common ends,
    ``n_links`` pairs of tokens that share a byte, ``groups_sha256`` of the groups.  A pair's count is the number of
    documents that hold it: ``count_sum`` adds it over the links, and ``n_best`` counts the links that no other pair of
    their A token beats.  Null and empty texts, and those that a vocabulary does not give back, have no tokens.
    Repeated rows are documents of their own.  One text must fit a task about 100 times over.
    """
    made: list[WordTokens] = []

    def words() -> WordTokens:
        if not made:
            made.append(WordTokens(ranks_path, pieces_path))
        return made[0]

    size = len(sentencepiece.SentencePieceProcessor(model_file=pieces_path))
    all_pairs = size * (max(read_ranks(ranks_path).values()) + 1)
    code = np.uint32 if all_pairs <= 1 << 32 else np.int64
    id_type = documents.schema[doc_id].dataType.simpleString()
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = Alignment(words(), part.column("text").to_pylist())
                left, right = found.links
                owner = np.searchsorted(found.left_bounds, left, "right") - 1
                keys, times = np.unique(owner * all_pairs + found.left[left].astype(np.int64) * size + found.right[right], return_counts=True)
                bounds = np.searchsorted(keys, np.arange(part.num_rows + 1) * all_pairs)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(found.left_bounds)), pa.array(np.diff(found.right_bounds)),
                    pa.array(found.groups()), pa.array(np.bincount(owner, minlength=part.num_rows)), pa.array(found.digests()),
                    _binaries((keys % all_pairs).astype(code), bounds), _binaries(times.astype(np.uint32), bounds)], columns)

    texts = saved(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        aligned, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"),
        "aligned", "zstd").withColumn("row", F.monotonically_increasing_id())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), code), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], ["pair", "n"])

    pairs = texts.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = saved(pairs.withColumn("a", F.expr(f"pair div {size}")), "pairs")
    pairs = pairs.join(pairs.groupBy("a").agg(F.max("n").alias("most")), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))

    power = F.floor(F.log2("n")).cast("int")
    least, held = 0, 0
    for level, rows in sorted(pairs.groupBy(power.alias("power")).count().collect(), reverse=True):
        held += rows
        if held > shared_pairs:
            least = level + 1
            break
    table = pairs.where(power >= least).toArrow()
    order = np.argsort(table.column("pair").to_numpy())
    shared = texts.sparkSession.sparkContext.broadcast(tuple(table.column(name).to_numpy()[order] for name in ("pair", "n", "best")))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = shared.value
        for batch in batches:
            of_text = np.fromiter(map(len, batch.column("pairs").to_pylist()), np.int64, batch.num_rows) // np.dtype(code).itemsize
            bounds = np.concatenate(([0], np.cumsum(of_text)))
            keys = np.frombuffer(b"".join(batch.column("pairs").to_pylist()), code).astype(np.int64)
            times = np.frombuffer(b"".join(batch.column("times").to_pylist()), np.uint32).astype(np.int64)
            at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
            held = known[at] == keys if len(known) else np.zeros(len(keys), bool)
            at = at[held]
            sums = np.zeros((2, len(keys) + 1), np.int64)
            sums[0, 1:][held] = times[held] * best[at]
            sums[1, 1:][held] = times[held] * counts[at]
            n_best, count_sum = (np.diff(np.cumsum(row)[bounds]) for row in sums)
            rest = np.concatenate(([0], np.cumsum(~held)))[bounds].astype(np.int32)
            others = pa.ListArray.from_arrays(rest, pa.StructArray.from_arrays(
                [pa.array(keys[~held]), pa.array(times[~held])], ["pair", "times"]))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, (*columns[:6], "row")), pa.array(n_best), pa.array(count_sum), others],
                [*columns[:6], "row", "n_best", "count_sum", "others"])

    schema = texts.drop("pairs", "times").schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")
    result = texts.mapInArrow(weighed, f"{schema}, n_best long, count_sum long, others array<struct<pair: long, times: long>>")
    if least:
        result = saved(result, "weighed")
        rest = (result.select("row", F.inline("others")).join(pairs.where(power < least), "pair").groupBy("row")
                .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more")))
        result = (result.join(rest, "row", "left")
                  .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
                  .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0))))
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """The alignment of the byte-pair and the piece vocabulary of ``TOKENIZER_DIR`` over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                 os.path.join(folder, "piece_bpe_32k.model"))
