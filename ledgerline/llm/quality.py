"""A text quality classifier: kernel ridge regression over document statistics, with calibrated scores.

Each whole text becomes a short vector of statistics (shares of character kinds, word lengths, repeated
words).  Random Fourier features approximate a Gaussian kernel on it, so the ridge fit needs only the
normal equations, which every partition sums on its own.  Isotonic regression on labelled documents kept
out of the fit turns the ridge value into the probability of a good document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import saved
from ledgerline.llm.text_arrays import slices, text_bytes, words

KERNEL_FEATURES = 256
RIDGE = 1e-4
KEEP_SCORE = 0.7
#: One labelled document of so many is kept for calibration.
CALIBRATION_FOLD = 5
#: Ridge values are counted on a grid of this step for calibration, so the counts have a fixed size.
GRID = 1 / 2048

#: Character kinds whose shares describe a text; other ASCII characters are one more kind, as are all others.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,", "!", "?;:'\"-()", "|")


def _kinds() -> np.ndarray:
    table = np.full(256, len(KINDS), np.int64)
    table[128:] = len(KINDS) + 1
    for kind, characters in enumerate(KINDS):
        table[list(characters.encode())] = kind
    return table


_KIND = _kinds()
STATISTICS = len(KINDS) + 2 + 5


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null or empty text has zeros."""
    raw, offsets = text_bytes(texts)
    n, kinds = len(offsets) - 1, len(KINDS) + 2
    sizes = np.diff(offsets)
    doc = np.repeat(np.arange(n) * kinds, sizes)
    shares = np.bincount(doc + _KIND[raw], minlength=n * kinds).reshape(n, kinds) / np.maximum(sizes, 1)[:, None]
    found = words(texts)
    count, owner = found.counts, found.documents()
    order = np.lexsort((found.hashes, owner))
    hashes, of = found.hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    again = np.zeros(len(hashes), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.bincount(of[fresh], minlength=n)
    some = np.maximum(count, 1)
    return np.column_stack([
        shares, np.log1p(count), np.log1p(sizes / some), distinct / some,
        np.log1p(distinct) / np.maximum(np.log1p(count), 1), np.bincount(owner[again], minlength=n) / some])


@dataclass
class QualityModel:
    """A fitted classifier; ``score`` applies it to a text column."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.centre) / self.scale, -8, 8)
        kernel = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(x)), x, kernel])

    def ridge(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def chance(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(stats), self.values, self.chances)

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is good; null and empty texts are scored too."""
        model = self

        @F.arrow_udf("double")
        def quality(batch: pa.Array) -> pa.Array:
            table = pa.record_batch([batch], ["text"])
            parts = [model.chance(statistics(part.column("text"))) for part in slices(table)]
            return pa.array(np.concatenate([np.empty(0), *parts]))

        return quality(text)


def isotonic(values: np.ndarray, total: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and levels of the best non-decreasing fit of good/total over ascending ``values``."""
    blocks: list[list[float]] = []
    for value, n, k in zip(values, total, good, strict=True):
        blocks.append([value * n, n, k])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 1], sums[:, 2] / sums[:, 1]


def fit_quality(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", seed: int = 7) -> QualityModel:
    """Fit on every document that ``labels`` marks 0 or 1 (other marks and null are ignored).

    A document labelled several times counts once for each label.  With no labels at all every score is
    0.5; with labels of one kind it is that label.
    """
    stats_type = "array<double>"

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                flat = statistics(part.column("text"))
                rows = pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * STATISTICS, flat.ravel())
                yield pa.RecordBatch.from_arrays([part.column("doc"), rows], ["doc", "stats"])

    id_type = documents.schema[doc_id].dataType.simpleString()
    stats = (documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
             .mapInArrow(described, f"doc {id_type}, stats {stats_type}"))
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("doc"), F.col(label).cast("int").alias("good"))
    rows = saved(stats.join(marks, "doc").select(
        "stats", "good", (F.pmod(F.xxhash64("doc"), F.lit(CALIBRATION_FOLD)) == 0).alias("calibrates")), "quality")

    moments = rows.agg(F.count("*"), F.avg("good"), *[F.avg(F.col("stats")[k]) for k in range(STATISTICS)],
                       *[F.stddev_pop(F.col("stats")[k]) for k in range(STATISTICS)]).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        centre=np.zeros(STATISTICS), scale=np.ones(STATISTICS),
        directions=rng.normal(size=(STATISTICS, KERNEL_FEATURES)) / np.sqrt(STATISTICS),
        phases=rng.uniform(0, 2 * np.pi, KERNEL_FEATURES),
        weights=np.zeros(1 + STATISTICS + KERNEL_FEATURES), values=np.zeros(1), chances=np.full(1, 0.5))
    if not moments[0]:
        return model
    model.chances = np.full(1, float(moments[1]))
    if moments[1] in (0, 1):
        return model
    model.centre = np.array(moments[2: 2 + STATISTICS], float)
    model.scale = np.maximum(np.array(moments[2 + STATISTICS:], float), 1e-6)

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.weights), len(model.weights) + 1))
        for batch in batches:
            x = model.features(_matrix(batch.column("stats")))
            total += x.T @ np.column_stack([x, batch.column("good").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    width = len(model.weights)
    sums = (rows.where(~F.col("calibrates")).mapInArrow(normal_equations, "sums binary").rdd
            .map(lambda row: np.frombuffer(row[0])).treeReduce(np.add)).reshape(width, width + 1)
    penalty = RIDGE * max(sums[0, 0], 1) * np.eye(width)
    penalty[0, 0] = 1e-9
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    def ridge_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.rint(np.clip(model.ridge(_matrix(batch.column("stats"))), -1, 2) / GRID)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), batch.column("good")], ["cell", "good"])

    counts = (rows.where("calibrates").mapInArrow(ridge_values, "cell int, good int")
              .groupBy("cell").agg(F.count("*").alias("n"), F.sum("good").alias("good")).orderBy("cell").toPandas())
    if len(counts):
        model.values, model.chances = isotonic(
            counts["cell"].to_numpy() * GRID, counts["n"].to_numpy(float), counts["good"].to_numpy(float))
    return model


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learnt from three quarters of the labelled ones.

    One row per document: whether its labels were held out of the learning, its score (the probability
    that it is good) and the decision at ``KEEP_SCORE``.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_quality(documents, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))
