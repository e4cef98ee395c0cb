"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors within a squared distance D are, in one at least of k blocks of coordinates, within D / k.  A
fixed random rotation spreads each vector evenly over the blocks, each block is joined on its own as a range
join over a grid, and the union of the candidates is verified on the whole vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.tables import saved

COSINE = 0.98
BLOCK_WIDTH = 8
#: Leading coordinates of a block that place a vector in the grid; its cells are two radii wide.
GRID_WIDTH = 3


def _blocks(vectors: DataFrame, cosine: float, probes: bool) -> DataFrame:
    """Each vector's rotated blocks in their home cells, or in every cell that the radius reaches."""
    axes = [f"x{k}" for k in range(BLOCK_WIDTH)]

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("unit").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                units = rows.column("unit").flatten().to_numpy().reshape(-1, size)
                turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
                count = -(-size // BLOCK_WIDTH)
                turned = np.zeros((len(units), count * BLOCK_WIDTH))
                turned[:, :size] = units @ turn
                radius = np.sqrt(2 * (1 - cosine) / count) + 1e-6
                for block in range(count):
                    x = turned[:, block * BLOCK_WIDTH: (block + 1) * BLOCK_WIDTH]
                    grid = x[:, :GRID_WIDTH]
                    low = np.floor((grid - radius if probes else grid) / (2 * radius)).astype(np.int64)
                    high = np.floor((grid + radius) / (2 * radius)).astype(np.int64) if probes else low
                    for step in product((0, 1), repeat=GRID_WIDTH if probes else 0):
                        cell = low + np.array(step, np.int64) if probes else low
                        reached = (cell <= high).all(axis=1)
                        out = rows.filter(pa.array(reached))
                        yield pa.RecordBatch.from_arrays(
                            [out.column("node"), out.column("label"), pa.array(np.full(len(out), size * 4096 + block)),
                             pa.array(np.ravel(cell[reached] @ (1 << np.array([0, 20, 40])))),
                             pa.array(np.full(len(out), radius ** 2)), *(pa.array(x[reached, k]) for k in range(BLOCK_WIDTH))],
                            ["node", "label", "block", "cell", "budget", *axes])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(rotate, f"node long, label {label}, block long, cell long, budget double, "
                              + ", ".join(f"{x} double" for x in axes))


def linked_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                   cosine: float = COSINE) -> DataFrame:
    """Links between vectors of one label whose cosine is ``cosine`` or more.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (whether that is its own).  A vector without a label,
    and one that is null, empty, zero or holds null or non-finite components, links with nothing.  Equal
    vectors are compared once.
    """
    numbers = F.transform(F.col(embedding), lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate("numbers", F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), numbers.alias("numbers")).withColumn(
        "length", length)
    usable = F.col("label").isNotNull() & (F.col("length") > 0) & (F.col("length") < float("inf"))
    rows = saved(rows.select("vec_id", "label", F.when(usable, F.transform("numbers", lambda x: x / F.col("length"))).alias("unit"))
                 .withColumn("same", F.when(F.col("unit").isNotNull(), F.xxhash64("label", "unit"))), "vectors")
    nodes = saved(rows.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("unit").alias("unit")), "nodes")

    home, probe = _blocks(nodes, cosine, False).alias("a"), _blocks(nodes, cosine, True).alias("b")
    apart = " + ".join(f"(a.x{k} - b.x{k}) * (a.x{k} - b.x{k})" for k in range(BLOCK_WIDTH))
    candidates = home.join(probe, F.expr(
        f"a.label = b.label and a.block = b.block and a.cell = b.cell and a.node < b.node and {apart} <= a.budget")).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    dot = F.aggregate(F.zip_with("left", "right", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    links = saved(
        candidates.join(nodes.select(F.col("node").alias("a"), F.col("unit").alias("left"), F.col("copies").alias("a_copies")), "a")
        .join(nodes.select(F.col("node").alias("b"), F.col("unit").alias("right"), F.col("copies").alias("b_copies")), "b")
        .where(dot >= cosine).select("a", "b", "a_copies", "b_copies"), "links")
    degrees = links.select(F.col("a").alias("node"), F.col("b_copies").alias("more")).unionAll(
        links.select("b", "a_copies")).groupBy("node").agg(F.sum("more").alias("more"))
    classes = (nodes.select("same", "node", "copies").join(degrees, "node", "left")
               .join(connected_components(links.select("a", "b")), "node", "left")
               .select("same", (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "node").alias("component")))
    return rows.join(classes, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate class of every embedding, within its label."""
    return linked_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
