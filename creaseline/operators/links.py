"""Iterative message passing over weighted edges (sparse matrix-vector multiplication).

Edges are mapped to numeric node IDs, grouped into adjacency lists and cached once, so each
iteration joins and shuffles only per-node values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
)

from creaseline.functions.measures import total
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate, alias_columns, union_all

# Nodes with more outgoing edges than this are sharded across several tasks.
LINKS_PER_SHARD = 20_000
# Approximate maximum number of edges that one task pre-aggregates by receiver before the shuffle.
EDGES_PER_TASK = 5_000_000


def index_nodes(nodes: DataFrame) -> DataFrame:
    """Assign each `node` an `id` and a `shards` count based on `links`. Materialize the result."""
    num_shards = (floor(col("links") / LINKS_PER_SHARD) + 1).cast("int")
    node_id = monotonically_increasing_id()
    return nodes.withColumns({"id": node_id, "shards": num_shards}).drop("links")


def _choose_num_partitions(links: DataFrame) -> int:
    """Pick the fewest partitions that keep all cores busy, as each emits a sum for most receivers."""
    num_edges = links.count()
    num_cores = links.sparkSession.sparkContext.defaultParallelism
    num_waves = num_edges // (num_cores * EDGES_PER_TASK) + 1
    # Cached partitions are not coalesced, so cap the count to avoid over-partitioning small graphs.
    return min(num_cores * num_waves, num_edges // LINKS_PER_SHARD + 1)


def partition_edges(
    links: DataFrame, senders: DataFrame, receivers: DataFrame
) -> DataFrame:
    """Shard edges (`source`, `target`, `weight`) between indexed nodes for use in `propagate`."""
    sources = senders.select(
        alias_columns({"source": "node", "sender": "id", "shards": "shards"})
    )
    targets = receivers.select(alias_columns({"target": "node", "id": "id"}))
    shard = pmod(F.hash("id"), "shards").alias("shard")
    indexed_edges = Lookup(targets, ["target"]).join(
        Lookup(sources, ["source"]).join(links, "inner"), "inner"
    )
    sharded_edges = indexed_edges.select("sender", shard, "id", "weight")
    sharded_edges = sharded_edges.repartition(
        _choose_num_partitions(links), "sender", "shard"
    )
    # Two primitive arrays are much faster to read from the cache than one array of structs.
    adjacency = aggregate(
        sharded_edges, ["sender", "shard"], links=collect_list(struct("id", "weight"))
    )
    return adjacency.select(
        "sender",
        "shard",
        *alias_columns({"ids": "links.id", "weights": "links.weight"}),
    )


def propagate(
    links: DataFrame, senders: DataFrame, value: Column, receivers: DataFrame
) -> DataFrame:
    """Add `received` to each receiver: the sum of edge weight times sender `value`."""
    sender_values = senders.select(
        col("id").alias("sender"), "shards", value.alias("value")
    )
    replicated = sender_values.selectExpr(
        "sender", "explode(sequence(0, shards - 1)) AS shard", "value"
    )
    joined = links.join(replicated.hint("shuffle_hash"), ["sender", "shard"])
    exploded = joined.select("weights", "value", posexplode("ids").alias("place", "id"))
    messages = exploded.selectExpr("id", "weights[place] * value AS received")
    # Use a union instead of a join to carry the receiver columns through the same shuffle.
    receiver_cols = {name: F.max(name) for name in receivers.columns if name != "id"}
    return aggregate(
        union_all([receivers, messages]),
        ["id"],
        **receiver_cols,
        received=total("received"),
    )
