"""Circuits: connected components of the player graph, within which records are comparable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from creaseline.operators.components import connected_components
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate
from creaseline.sources.scratch import checkpoint


def player_circuits(deliveries: DataFrame) -> DataFrame:
    """Return each player's circuit, labelled by its minimum player name, and the circuit's size."""
    # Edges from one player on a delivery to the other two are enough to connect all three.
    source = coalesce("batter", "non_striker", "bowler")
    targets = array(coalesce("non_striker", source), coalesce("bowler", source))
    edges = deliveries.select(source.alias("a"), explode(targets).alias("b")).dropna()
    members = checkpoint(connected_components(edges))
    circuits = aggregate(
        members, ["component"], circuit=F.min("node"), circuit_size=count("*")
    )
    joined = Lookup(circuits, ["component"]).join(members, "inner")
    return joined.select(col("node").alias("player"), "circuit", "circuit_size")
