"""Connected components of a link table, for tables of any size.

Links are rewritten towards the smallest neighbour in alternating steps
until every node points straight at the smallest node it can reach. All
steps are joins and partial aggregations over links; no component is ever
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.functions.joins import growing
from claimweave.llm.common import saved


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def _towards_least(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least_neighbour(both).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(growing(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_together(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = _least_neighbour(links)
    moved = links.join(growing(least), "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable, itself included. Nodes are
    of any ordered type. Links to itself, repeated links and links with a
    null end change nothing; nodes that only such links name are left out.
    An empty table gives an empty result.
    """
    links = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while True:
        inner = links.join(growing(links.select(F.col("b").alias("a")).distinct()), "a", "left_semi").limit(1)
        several = links.groupBy("a").count().where("count > 1").limit(1)
        if inner.select("a").unionByName(several.select("a")).isEmpty():
            break
        links = saved(_smaller_together(_towards_least(links)), "links")
    children = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return children.unionByName(roots)
