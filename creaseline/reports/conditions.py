"""Reports on scoring by season and venue, par scores and chase success rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    percentile,
    when,
)

from creaseline.functions.laws import FINISHED_RESULTS, phase
from creaseline.functions.measures import total
from creaseline.functions.parsing import plain_count
from creaseline.functions.ratios import exact_per_over, exact_percent
from creaseline.operators.relational import aggregate, alias_columns, sum_columns
from creaseline.operators.tally import tally
from creaseline.silver.records import aggregate_scoring, get_unique_matches

_QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}


def _get_finished_matches(matches: DataFrame) -> DataFrame:
    return get_unique_matches(matches).filter(col("result").isin(*FINISHED_RESULTS))


def scoring_subtotals(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Roll up scoring by season, venue and phase; `level` separates subtotals from null groups."""
    totals = {
        "balls": count("ball"),
        "runs": total("total_runs"),
        "wickets": total("is_wicket"),
    }
    phase_totals = tally(deliveries, [phase()], totals).by(matches, "season", "venue")
    hierarchy = ["season", "venue", "phase"]
    level_labels = [when(grouping(name) == 0, name) for name in reversed(hierarchy)]
    measures = {
        "level": coalesce(*level_labels, lit("all")),
        "matches": count_distinct("match_id"),
        **sum_columns(*totals),
    }
    subtotals = phase_totals.rollup(*hierarchy).agg(*alias_columns(measures))
    run_rate = exact_per_over("runs", "balls").alias("run_rate")
    return subtotals.select("level", *hierarchy, "matches", *totals, run_rate)


def par_scores(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarise first-innings totals per venue: exact quartiles, highest and lowest defended.

    Spark's exact percentile stores one counter per distinct total instead of buffering every row.
    """
    first_innings = aggregate_scoring(
        deliveries.filter(col("inning") == 1), ["match_id"]
    )
    return aggregate(
        first_innings.join(
            _get_finished_matches(matches).dropna(subset=["venue"]), "match_id"
        ),
        ["venue"],
        matches=count("*"),
        **{name: percentile("runs", quantile) for name, quantile in _QUARTILES.items()},
        highest=F.max("runs"),
        lowest_defended=F.min(when(col("result") == "runs", col("runs"))),
    )


def chase_success(matches: DataFrame, band_width: int = 20) -> DataFrame:
    """Return chase wins, ties and success rate per season and target band of `band_width` runs."""
    target = col("target")
    chases = _get_finished_matches(matches).withColumn(
        "target", plain_count("target_runs")
    )
    bands = aggregate(
        chases.dropna(subset=["target"]),
        ["season", (target - target % band_width).cast("int").alias("band_start")],
        chases=count("*"),
        won=count_if(col("result") == "wickets"),
        tied=count_if(col("result") == "tie"),
    )
    return bands.withColumn("success_pct", exact_percent("won", "chases"))
