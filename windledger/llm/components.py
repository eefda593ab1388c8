"""Connected components of a graph too large for one machine.

Randomised contraction: in each round every node takes as its representative
the neighbour (or itself) that comes first in a random order, and the edges are
moved to the representatives. The expected number of nodes falls by a constant
factor each round whatever the graph's shape, so long chains and huge stars
both end after a logarithmic number of rounds. No group is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (a bigint, b bigint).

    Returns node and component, one row per node; two nodes share a component
    exactly if links lead from one to the other. Which number names a component
    is arbitrary. Links of a node to itself and repeated links are ignored.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = saved(both, "component-edges")
    members = None
    seed = 0
    while members is None or not edges.isEmpty():
        seed += 1
        order = lambda node: F.struct(F.xxhash64(node, F.lit(seed)).alias("place"), F.col(node).alias("node"))
        chosen = (
            edges.groupBy("a")
            .agg(F.min(order("b")).alias("first"))
            .select("a", F.least("first", order("a"))["node"].alias("chosen"))
        )
        chosen = saved(chosen, "component-choices")
        if members is None:
            members = chosen.select(F.col("a").alias("node"), F.col("chosen").alias("component"))
        else:
            moved = members.join(chosen, members["component"] == chosen["a"], "left")
            members = saved(
                moved.select("node", F.coalesce("chosen", "component").alias("component")),
                "component-members",
            )
        other = chosen.select(F.col("a").alias("b"), F.col("chosen").alias("other"))
        edges = saved(
            edges.join(chosen, "a")
            .join(other, "b")
            .where("chosen <> other")
            .select(F.col("chosen").alias("a"), F.col("other").alias("b"))
            .distinct(),
            "component-edges",
        )
    return members
