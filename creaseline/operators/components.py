"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate, explode_roles
from creaseline.sources.scratch import materialize


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Select the neighbour with the lowest hash as each node's representative.

    This merges all leaves of a hub in one step. On odd steps the node itself is also a candidate,
    which allows the two endpoints of an edge to merge.
    """
    seed = lit(step)
    hashed = {src: struct(xxhash64(seed, src), col(src).alias("node")) for src in "ab"}
    min_endpoint = least(*hashed.values())
    candidates = [
        {"node": src, "vote": min_endpoint if step % 2 else hashed[dst]}
        for src, dst in ("ab", "ba")
    ]
    return aggregate(
        edges.select(explode_roles(*candidates)),
        ["node"],
        component=F.min("vote")["node"],
    )


def _relabel_nodes(rows: DataFrame, column: str, representatives: Lookup) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmatched nodes unchanged."""
    joined = representatives.join(rows.withColumn("follower", col(column)), "left")
    return joined.withColumn(column, coalesce("leader", column)).select(rows.columns)


def _as_lookup(representatives: DataFrame) -> Lookup:
    return Lookup(representatives.toDF("follower", "leader"), ["follower"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, identified by a member node.

    Pass isolated nodes as self-loops. Each step contracts every node into its representative,
    which shrinks the graph by a constant factor on average, so even a long chain takes only a
    logarithmic number of steps. Every join spreads high-degree nodes across tasks to avoid skew.
    """
    edges = materialize(_to_undirected(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = _as_lookup(_select_representatives(edges, step=len(mappings)))
        mappings.append(representatives.entries.toDF("node", "component"))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives), "b", representatives
        )
        edges = materialize(_to_undirected(contracted.filter("a <> b")))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", _as_lookup(labels))
    return labels
