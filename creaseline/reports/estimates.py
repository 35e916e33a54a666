"""Approximate dashboard metrics computed from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from creaseline.functions.measures import total
from creaseline.operators.relational import aggregate, all_of, alias_columns
from creaseline.operators.tally import tally

# 2^14 HyperLogLog registers: about 16 kB per sketch, with a standard error below 1%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
_PARTICIPANTS = {
    "batters": ["batter"],
    "bowlers": ["bowler"],
    "duels": ["batter", "bowler"],
}


def _hll_sketch(columns: Sequence[str]) -> Column:
    # Hash to combine columns into one value and to count empty strings, which the sketch skips.
    all_not_null = all_of(col(name).isNotNull() for name in columns)
    return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), SKETCH_BITS)


def build_participant_sketches(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ball counts and mergeable HLL sketches of batters, bowlers and matchups per season."""
    matchups = tally(deliveries, ["batter", "bowler"], {"balls": count("*")}).by(
        matches, "season"
    )
    sketches = {name: _hll_sketch(columns) for name, columns in _PARTICIPANTS.items()}
    return aggregate(matchups, ["season"], balls=F.sum("balls"), **sketches)


def estimate_participant_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct batters, bowlers and matchups per season and overall from the sketches."""
    merged = {name: hll_union_agg(name) for name in _PARTICIPANTS}
    overall = aggregate(sketches, [], scope=lit("all"), balls=total("balls"), **merged)
    all_scopes = sketches.withColumn("scope", lit("season")).unionByName(
        overall, allowMissingColumns=True
    )
    estimates = {name: hll_sketch_estimate(name) for name in _PARTICIPANTS}
    return all_scopes.select("scope", "season", "balls", *alias_columns(estimates))


def score_percentiles(
    deliveries: DataFrame,
    matches: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 99),
) -> DataFrame:
    """Return approximate percentiles of individual batting scores per season."""
    measures = {"runs": total("batsman_runs")}
    batter_innings = tally(deliveries, ["inning", "batting_team", "batter"], measures)
    per_season = aggregate(
        batter_innings.by(matches, "season"),
        ["season"],
        innings=count("*"),
        percentile=lit(list(percentiles)),
        score=approx_percentile(
            "runs", [p / 100 for p in percentiles], QUANTILE_ACCURACY
        ),
    )
    exploded = per_season.select(
        "season", "innings", inline(arrays_zip("percentile", "score"))
    )
    return exploded.select("season", "percentile", "innings", "score")


def leading_six_hitters(
    deliveries: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return the batters who hit at least 1 / `share_denominator` of all sixes.

    At most `share_denominator` batters qualify. Sixes are filtered at the scan and pre-aggregated
    before the shuffle, so a frequent-items sketch would save nothing and the counts are exact.
    """
    sixes = deliveries.filter(col("batsman_runs") == 6).dropna(subset=["batter"])
    total_sixes = sixes.select(count("*")).scalar()
    hitters = aggregate(sixes, ["batter"], sixes=count("*")).withColumn(
        "all_sixes", total_sixes
    )
    return hitters.filter(col("sixes") * share_denominator >= col("all_sixes"))
