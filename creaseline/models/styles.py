"""Batter similarity and clustering by share of dot balls, 1-3 runs, fours and sixes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, stddev_pop, when

from creaseline.operators.neighbours import nearest_neighbours
from creaseline.operators.relational import aggregate
from creaseline.sources.scratch import checkpoint, checkpoint_with_metrics

MIN_BALLS_FACED = 60
# The inclusive (min, max) range of runs off the bat counted by each share column.
SHARE_RUN_RANGES = {
    "dot_share": (0, 0),
    "run_share": (1, 3),
    "four_share": (4, 4),
    "six_share": (6, 6),
}
_CLUSTERING_SEED = 7


def build_batter_profiles(
    deliveries: DataFrame, least_balls: int = MIN_BALLS_FACED
) -> DataFrame:
    """Compute scoring shares for each batter with at least `least_balls` delivery rows."""
    shares = {
        name: count_if(col("batsman_runs").between(*run_range)) / count("*")
        for name, run_range in SHARE_RUN_RANGES.items()
    }
    valid_deliveries = deliveries.dropna(subset=["batter", "batsman_runs"])
    profiles = aggregate(valid_deliveries, ["batter"], balls=count("*"), **shares)
    return profiles.filter(col("balls") >= least_balls)


def find_similar_batters(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find the exact `k` nearest neighbours of each batter profile."""
    dots, running, fours, sixes = map(col, SHARE_RUN_RANGES)
    # The shares sum to about 1, so nearly all variance lies along these three orthonormal axes.
    axes = [
        (1 + dots + running - fours - sixes) / 2,
        (1 + dots - running + fours - sixes) / 2,
        (1 + dots - running - fours + sixes) / 2,
    ]
    return nearest_neighbours(
        checkpoint(profiles), "batter", list(SHARE_RUN_RANGES), axes, k
    )


def cluster_batter_styles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each profile a k-means `cluster`, using shares scaled to unit variance."""
    stddevs = {
        name: when(F.min(name) < F.max(name), stddev_pop(name))
        for name in SHARE_RUN_RANGES
    }
    profiles, stddevs = checkpoint_with_metrics(profiles, **stddevs)
    scaled_features = [col(name) / stddev for name, stddev in stddevs.items() if stddev]
    if not scaled_features:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector(array(*scaled_features)))
    kmeans = KMeans(
        k=num_clusters,
        seed=_CLUSTERING_SEED,
        tol=0.01,
        maxIter=50,
        predictionCol="cluster",
    )
    return kmeans.fit(points).transform(points).drop("features")
