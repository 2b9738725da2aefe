"""Connected components of a link table, by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointstream.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` has two BIGINT columns ``a`` and ``b``, in either order, with
    repeats and self-links allowed; an empty table gives an empty result.

    Each step ranks the nodes by a hash of its own, points every node at the
    lowest-ranked of itself and its neighbours, and contracts the links to the
    nodes pointed at. Random ranks shrink any graph, long chains included, by
    a constant factor per step. Only aggregates and equi-joins touch the links,
    so a node with very many neighbours is reduced before it is shuffled.
    """
    steps = []
    live = links.select("a", "b").where("a != b")
    while True:
        both = stored(live.union(live.select("b", "a")).distinct(), "component-links")
        if both.isEmpty():
            break
        step = F.lit(len(steps))
        rank = lambda c: F.xxhash64(F.col(c), step)
        lowest = both.groupBy("a").agg(F.min_by("b", rank("b")).alias("b"))
        target = stored(
            lowest.select(F.col("a").alias("node"), F.when(rank("b") < rank("a"), F.col("b")).otherwise(F.col("a")).alias("target")),
            "component-targets",
        )
        steps.append(target)
        live = (
            both.where("a < b")
            .join(target.select(F.col("node").alias("a"), F.col("target").alias("ta")), "a")
            .join(target.select(F.col("node").alias("b"), F.col("target").alias("tb")), "b")
            .where("ta != tb")
            .select(F.col("ta").alias("a"), F.col("tb").alias("b"))
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).where("false")
    roots = steps.pop().withColumnRenamed("target", "root")
    while steps:
        later = roots.select(F.col("node").alias("target"), "root")
        roots = steps.pop().join(later, "target", "left").select("node", F.coalesce("root", "target").alias("root"))
    roots = stored(roots, "component-roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return stored(roots.join(smallest, "root").select("node", "component"), "components")
