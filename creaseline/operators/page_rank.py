"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from creaseline.functions.measures import sum_if
from creaseline.operators.links import partition_edges, index_nodes, propagate
from creaseline.operators.relational import aggregate, explode_roles, sum_columns
from creaseline.sources.scratch import cached, checkpoint, checkpoint_with_metrics


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each `node` with its total `incoming` and `outgoing` weight and PageRank `score`.

    `edges` has `source`, `target` and `weight`; a zero-weight edge only adds its endpoints as nodes.
    Scores start uniform and sum to 1. Sinks (no outgoing weight) spread their score over all nodes.
    """
    edges = checkpoint(edges)
    endpoints = edges.select(
        explode_roles(
            {"node": "source", "incoming": lit(0), "outgoing": "weight"},
            {"node": "target", "incoming": "weight", "outgoing": lit(0)},
        )
    )
    is_sink = col("outgoing") == 0
    degrees = aggregate(
        endpoints,
        ["node"],
        **sum_columns("incoming", "outgoing"),
        links=count_if(~is_sink),
    )
    nodes, node_counts = checkpoint_with_metrics(
        index_nodes(degrees), all=count("*"), sinks=count_if(is_sink)
    )
    output_cols = ["node", "incoming", "outgoing", "score"]
    num_nodes = node_counts["all"]
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0)).select(output_cols)

    node_attrs = nodes.select("id", "shards", "outgoing")
    scores = node_attrs.withColumn("score", lit(1 / num_nodes))
    sink_mass = node_counts["sinks"] / num_nodes
    score_per_weight = try_divide("score", "outgoing")
    sink_mass_expr = sum_if(is_sink, "score")
    with cached(
        partition_edges(edges.filter(col("weight") > 0), nodes, nodes)
    ) as adjacency:
        for _ in range(iterations):
            score = (1 - damping + damping * sink_mass) / num_nodes + damping * col(
                "received"
            )
            updated = propagate(
                adjacency, scores, score_per_weight, node_attrs
            ).withColumn("score", score)
            scores, metrics = checkpoint_with_metrics(
                updated.drop("received"), by_sinks=sink_mass_expr
            )
            sink_mass = metrics["by_sinks"]
    return nodes.join(scores.select("id", "score"), "id").select(output_cols)
