"""A Katz back-off language model of whole texts, and the scores it gives them.

Tokens are words, and one end for each text.  A word is predicted from the word before it.  Pairs of words that
occur have Good-Turing discounted counts; the mass that this frees after each word goes to all other words by
their own probabilities, so the chances after any word sum to one exactly.

The model holds every word and pair of the corpus, in tables that grow with it.  Words and pairs with at least
``COMMON_SHARE`` of all tokens are also looked up where texts are read, which spares the join most rows and all
of its hot keys; what a text holds of the others is joined with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved
from ledgerline.llm.text_arrays import Words, slices, words

#: Stand-ins for the hashes of a text's end and of what comes before its first word.
END_WORD, START_WORD = np.uint64(0), np.uint64(1)
#: Words and pairs with at least this share of all tokens, so 2 ** 22 of each at most, are looked up where texts are read.
COMMON_SHARE = 2.0 ** -22
#: How many pairs occur once, twice and so on up to this count shapes the discounts.
COUNTS_FITTED = 6


@dataclass
class Common:
    """Common words (by hash) and pairs (by key), sorted, with all that scoring needs of them.

    ``backoff`` has the log10 weight of words not seen after each word, and ``start`` that at the start of a text.
    ``gains`` has the log10 chance of each pair over what backing off would give it.
    """

    words: np.ndarray
    counts: np.ndarray
    backoff: np.ndarray
    start: float
    pairs: np.ndarray
    gains: np.ndarray


def places(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in a sorted table, -1 if it does not."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def token_pairs(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token's text, the hash of the word before it, its own hash, and the key of both (as ``pair_key``)."""
    texts = np.arange(len(found.counts))
    tokens = np.insert(found.hashes, found.bounds[1:], END_WORD)
    before = np.roll(tokens, 1)
    before[found.bounds[:-1] + texts] = START_WORD
    return np.repeat(texts, found.counts + 1), before, tokens, (before << np.uint64(1) | before >> np.uint64(63)) ^ tokens


def pair_key(before: str, word: str) -> Column:
    """One hash for two: the first is rotated by a bit, so the order of the words counts."""
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(F.col(word))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token of ``text`` occurs (``word``: its hash, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=1 << 22):
                unique, n = np.unique(words(part.column("text")).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(unique, END_WORD).view(np.int64)), pa.array(np.append(n, part.num_rows))], ["word", "n"])

    return saved(texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def pair_counts(texts: DataFrame) -> DataFrame:
    """How often each token (``word``) follows each other one (``before``) in ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=1 << 22):
                _, before, tokens, keys = token_pairs(words(part.column("text")))
                _, at, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before[at].view(np.int64)), pa.array(tokens[at].view(np.int64)), pa.array(n)], ["before", "word", "n"])

    counted = texts.select("text").mapInArrow(count, "before long, word long, n long")
    return saved(counted.groupBy("before", "word").agg(F.sum("n").alias("n")), "word-pairs")


def good_turing(n: np.ndarray | Column, seen: np.ndarray) -> np.ndarray | Column:
    """Discounted counts, from a line through the logarithms of how many pairs (``seen``) occur once, twice and so on.

    Each is below its count: a line too flat for that, or through fewer than two points, is replaced by a steeper one.
    """
    r = np.flatnonzero(seen) + 1
    slope = np.polyfit(np.log(r), np.log(seen[r - 1]), 1)[0] if len(r) > 1 else -2.0
    return n * (1 + 1 / n) ** (min(slope, -1.1) + 1)


def with_facts(rows: DataFrame, facts: DataFrame, key: str, common: Column) -> DataFrame:
    """``rows`` joined with the ``facts`` of a word; common ones are broadcast, so no task gets all rows of one word."""
    near = F.broadcast(facts.where(common))
    return rows.join(near, key).unionByName(rows.join(near, key, "left_anti").join(facts.where(~common), key))


def fit_model(texts: DataFrame, table: DataFrame, total: int, distinct: int) -> tuple[Common, DataFrame]:
    """The model of ``texts``, whose word counts are in ``table``: its common part, and all other words and pairs.

    The latter have a ``key`` and what each occurrence adds: ``more`` known tokens, ``logs`` (log10 of the word's count
    and one) and ``gain``.
    """
    least = max(1.0, total * COMMON_SHARE)
    pairs = pair_counts(texts)
    rarities = dict(pairs.where(F.col("n") <= COUNTS_FITTED).groupBy("n").count().collect())
    discounted = good_turing(F.col("n"), np.array([rarities.get(r, 0) for r in range(1, COUNTS_FITTED + 1)]))
    alone = (F.col("times") + 1) / F.lit(float(total + distinct + 1))
    paired = with_facts(pairs, table.select("word", F.col("n").alias("times")), "word", F.col("times") >= least)
    weights = saved(
        paired.groupBy("before").agg(F.sum("n").alias("followed"), F.sum(discounted).alias("used"), F.sum(alone).alias("lower"))
        .select("before", "followed", F.log10((1 - F.col("used") / F.col("followed")) / (1 - F.col("lower"))).alias("weight")), "back-off")
    gains = saved(
        with_facts(paired, weights, "before", F.col("followed") >= least)
        .select(pair_key("before", "word").alias("key"), "n", (F.log10(discounted / F.col("followed") / alone) - F.col("weight")).alias("gain")),
        "pair-gains")
    vocabulary = table.join(weights.select(F.col("before").alias("word"), "weight"), "word", "left").select(
        "word", "n", F.coalesce("weight", F.lit(0.0)).alias("weight"))

    is_common = F.col("n") >= least
    known = vocabulary.where(is_common).toPandas()
    known = known.set_index(known["word"].to_numpy(np.int64).view(np.uint64)).sort_index()
    close = gains.where(is_common).toPandas()
    close = close.set_index(close["key"].to_numpy(np.int64).view(np.uint64)).sort_index()
    start = weights.where(F.col("before") == int(START_WORD)).first()
    common = Common(known.index.to_numpy(np.uint64), known["n"].to_numpy(np.int64), known["weight"].to_numpy(float),
                    start["weight"] if start else 0.0, close.index.to_numpy(np.uint64), close["gain"].to_numpy(float))
    others = vocabulary.where(~is_common).select(
        F.col("word").alias("key"), F.lit(1).alias("more"), F.log10(F.col("n") + 1).alias("logs"), F.col("weight").alias("gain"))
    return common, others.unionAll(gains.where(~is_common).select("key", F.lit(0), F.lit(0.0), "gain"))


def in_each_text(owner: np.ndarray, keys: np.ndarray, texts: int) -> pa.ListArray:
    """The distinct ``keys`` of each text and how many ``times`` it has them."""
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)])
    counted = pa.StructArray.from_arrays(
        [pa.array(keys[first].view(np.int64)), pa.array(np.diff(first, append=len(keys)).astype(np.int64))], ["key", "times"])
    return pa.ListArray.from_arrays(np.searchsorted(owner[first], np.arange(texts + 1)).astype(np.int32), counted)


def language_scores(documents: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model learnt from those that ``training`` marks.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word counts) and ``score`` (by the Katz model).  A null or empty
    text is an end alone.  Without training texts every word is unknown, and unknown words have probability one.
    """
    rows = documents.select(F.col(doc_id).alias("doc"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    learnt = rows.where("training")
    table = word_counts(learnt)
    total, distinct = (x or 0 for x in table.agg(F.sum("n"), F.count("*")).first())
    common, others = fit_model(learnt, table, total, distinct)
    shipped = documents.sparkSession.sparkContext.broadcast(common)
    id_type = documents.schema[doc_id].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for batch in batches:
            for part in slices(batch):
                found, n = words(part.column("text")), part.num_rows
                owner, _, tokens, keys = token_pairs(found)
                at, pair = places(model.words, tokens), places(model.pairs, keys)
                known, close = at >= 0, pair >= 0
                logs, backoff = np.log10(model.counts[at[known]] + 1), model.backoff[at[known]]
                gains = np.bincount(owner[known], backoff, minlength=n) + np.bincount(owner[close], model.gains[pair[close]], minlength=n)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc"), part.column("training"), pa.array(found.counts + 1),
                    pa.array(np.bincount(owner[known], minlength=n)), pa.array(np.bincount(owner[known], logs, minlength=n), pa.float64()),
                    pa.array(gains + model.start, pa.float64()),
                    in_each_text(np.append(owner[~known], owner[~close]), np.append(tokens[~known], keys[~close]), n)],
                    ["doc", "training", "n_tokens", "known", "base", "gain", "rare"])

    parts = saved(rows.mapInArrow(score, f"doc {id_type}, training boolean, n_tokens long, known long, base double, gain double, "
                                  "rare array<struct<key:long,times:long>>").withColumn("row", F.monotonically_increasing_id()), "scores")
    looked_up = (parts.select("row", F.inline("rare")).join(others, "key").groupBy("row")
                 .agg(*[F.sum(F.col("times") * F.col(x)).alias(y) for x, y in (("more", "more"), ("logs", "logs"), ("gain", "gains"))]))
    base = F.col("base") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return parts.drop("rare").join(looked_up, "row", "left").select(
        F.col("doc").alias("doc_id"), "training", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain") + F.coalesce("gains", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document; one in seven is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = language_scores(spark.read.parquet(f"{root}/documents.parquet"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
