"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passline.llm.tables import stored
from passline.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has two long columns ``a`` and ``b``. Direction, repeats and self-links don't matter; links
    with a null end are ignored, and nodes without a link to another node are not in the result.

    Every round hooks all larger neighbours of a node to its smallest neighbour, then all smaller ones.
    Both steps are an aggregation to one minimum per node and a join. The smallest node of a huge component
    has very many neighbours, so its minimum is stored first: Spark can then split the join's rows. The
    number of links never grows, and the rounds end when each component is a star around its smallest node.
    Each round is stored, so a lost executor costs at most one round.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "lowest-neighbours")
        hooked = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hooked.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(
            hooked.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
