"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.staging import Staging


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges lead from larger to smaller."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops do not matter and edges with a null end are ignored.  Returns node
    and component, one row per node that differs from its component's
    smallest node.

    Large-star and small-star steps alternate until the edges stay the same;
    the number of rounds grows with the logarithm of the longest path.  A
    node's neighbours are only ever reduced to their minimum, before the
    shuffle where possible, so a hub with any number of edges is no burden
    to a single task.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    edges = staging.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(edges)
    while before[0]:
        edges, old = staging.keep(_small_star(_large_star(edges).distinct()).distinct()), edges
        staging.drop(old)
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.toDF("node", "component")


def groups_apart(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """Which groups still need comparing once their members have been compared with the first: a column key.

    ``shared`` has the members of groups (key, id) and ``joined`` the
    components (node, component) found so far.  Groups of two are settled, as
    are those inside one component; of groups with the same members, one is returned.
    """
    placed = shared.join(joined, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    groups = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.bit_xor(F.xxhash64("id")).alias("members"))
    return groups.where("n > 2 and low <> high").groupBy("members", "n").agg(F.min("key").alias("key")).select("key")
