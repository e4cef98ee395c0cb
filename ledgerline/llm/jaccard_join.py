"""Near-duplicate documents by an exact join in the metric space of Jaccard distances.

Documents are sets of word shingles; two link when their distance is at most 1 - ``similarity``.  The join
goes from coarse pivots to fine ones:

* The first pivots are single shingles.  A document lies nearer than 1 to the pivots that it holds and at 1
  from all others, so its cell is tied among its own shingles; ties go to the rarest.  A document on a
  boundary is copied to its next cells: two documents that link share one at least of the first
  n - ceil(similarity * n) + 1 shingles of each, so no link is lost.
* Within a cell, the document that shares most of its shingles with others, so the middle of a group of near
  copies, becomes the pivot, and the distance of every other one to it is measured.  Documents linked to the
  same pivot are in one component and are never compared with each other.
* Only a document with enough shared pivots goes further: the cells are extended by a share of the shingles,
  SLACK, and documents that link share so many pivots at least.
* Cells that still hold several components are joined again around other pivots, and at last between
  components, but only where the triangle inequality allows a link (two documents whose distances to the
  pivot differ by more than the threshold cannot link) and where enough shingles follow the shared one: a
  copy with many changes of its own has too few left in the common cells to link to anything there.

Equal sets are one node throughout, so thousands of exact copies cost one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.set_join import describe_sets, measured, rarest_shingles, whole_sets
from ledgerline.llm.tables import saved

SIMILARITY = 0.75
#: The share of a document's shingles by which its pivots exceed what one common pivot needs.
SLACK = 0.125
#: Rounds of document pivots before what is left is joined between components.
PIVOT_ROUNDS = 2
#: Times that documents with too few shared pivots are taken out of the cells.
PRUNINGS = 2
#: Pivots that two documents must share in the last join, at the places where shared ones of linked sets can stand.
SHARED = 3


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents link when their sets of five-word shingles have a Jaccard similarity of ``similarity``
    (two decimals) or more; a class is what links reach, named by its smallest id.  A text of fewer than
    five words is one shingle; a null or empty text links with nothing and is its own class.  Rows with a
    repeated id are judged each on their own.
    """
    limit, percent = 1 - similarity, round(similarity * 100)
    id_type = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    table, counts = describe_sets(rows, id_type)

    cell = Window.partitionBy("pivot")
    cells, rarity = rarest_shingles(rows, counts, similarity, SLACK)
    for _ in range(PRUNINGS):
        shared = saved(
            cells.withColumns({"low": F.min("node").over(cell), "high": F.max("node").over(cell)})
            .where("low < high").select("pivot", "node", "n", "place").distinct(), "cells")
        enough = (shared.groupBy("node", "n").agg(F.count("*").alias("held"))
                  .where(f"held >= greatest(1, floor(ceil(n * {percent} / 100) * {SLACK}))")
                  .select("node", (F.col("held") / F.col("n")).alias("central")))
        cells = shared.join(enough, "node")
    rarity.destroy()
    # Shingles that the same documents hold make equal cells: the first in their order stands for all, with their number.
    members = cells.groupBy("pivot").agg(
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("sum"), F.bit_xor(F.xxhash64("node")).alias("xor"),
        F.count("*").alias("size"), F.min("place").alias("place"))
    distinct = members.where("size > 1").groupBy("sum", "xor", "size").agg(
        F.min_by("pivot", F.struct("place", "pivot")).alias("pivot"), F.count("*").alias("times"))
    cells = saved(cells.join(distinct.select("pivot", "times"), "pivot").withColumn("component", F.col("node")), "cells")
    sample = table.join(cells.select("node").distinct(), "node").groupBy("node").agg(F.min("doc").alias("doc"))
    sets = whole_sets(rows, sample, id_type)

    links: list[DataFrame] = []
    for depth in range(PIVOT_ROUNDS):
        # A later pivot is the most central document among those that did not link to the one before.
        linked = F.coalesce(F.col("distance") <= limit, F.lit(True)) if depth else F.lit(False)
        choice = F.struct(linked, -F.col("central"), "node", "component")
        cells = cells.withColumn("chosen", F.min(choice).over(cell)).drop("centre", "distance").withColumn(
            "centre", F.col("chosen.node"))
        distances = measured(cells.where("component != chosen.component").select(
            F.col("node").alias("a"), F.col("centre").alias("b")).distinct(), sets)
        links.append(distances.where(f"100 * both >= {percent} * any").select("a", "b"))
        found = connected_components(reduce(DataFrame.unionAll, links))
        cells = saved(
            cells.drop("component", "chosen").join(found, "node", "left")
            .join(distances.select(F.col("a").alias("node"), F.col("b").alias("centre"), "distance"), ["node", "centre"], "left")
            .withColumn("component", F.coalesce("component", "node"))
            .withColumns({"low": F.min("component").over(cell), "high": F.max("component").over(cell)})
            .where("low < high").drop("low", "high"), "cells")
    one, other = cells.alias("one"), cells.alias("other")
    common = f"greatest(1, least({SHARED}, floor(least(one.n, other.n) * {SLACK})))"
    rest = one.join(other, F.expr(
        f"one.pivot = other.pivot and one.node < other.node and one.component != other.component"
        f" and 100 * least(one.n, other.n) >= {percent} * greatest(one.n, other.n)"
        f" and {100 + percent} * ({common} - 1 + least(one.n - one.place, other.n - other.place)) >= {percent} * (one.n + other.n)"
        f" and (one.centre != other.centre or coalesce(abs(one.distance - other.distance) <= {limit} + 1e-9, true))")).groupBy(
        F.col("one.node").alias("a"), F.col("other.node").alias("b")).agg(
        F.sum("one.times").alias("held"), F.first(F.expr(common)).alias("needed")).where("held >= needed")
    links.append(measured(rest, sets).where(f"100 * both >= {percent} * any").select("a", "b"))
    found = connected_components(reduce(DataFrame.unionAll, links))

    classed = table.select("doc", "n", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = classed.where("component is not null").groupBy("component").agg(F.min("doc").alias("name"))
    return classed.join(names, "component", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("name", "doc").alias("component_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, named by the smallest document id in it."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
