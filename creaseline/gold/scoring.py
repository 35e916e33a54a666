"""Team scoring by innings phase and by venue. Super overs are treated as regular innings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from creaseline.functions.laws import PHASE_LAST_OVERS, phase
from creaseline.functions.ratios import mean_per, per_over
from creaseline.gold.common import INNINGS_COLUMNS, boundary_counts
from creaseline.operators.relational import aggregate, sum_columns
from creaseline.operators.tally import MatchAggregate, tally

_TEAM_COLUMNS = ("batting_team", "bowling_team")


def phase_tally(
    deliveries: DataFrame, last_overs: Mapping[str, int] = PHASE_LAST_OVERS
) -> MatchAggregate:
    """Aggregate silver deliveries per innings and phase; `last_overs` sets the phase cutoffs."""
    additive_aggs = {
        "balls": count("ball"),
        "runs": F.sum("total_runs"),
        "batting_runs": F.sum("batsman_runs"),
        "extras": F.sum("extra_runs"),
        "wickets": F.sum("is_wicket"),
        **boundary_counts(),
    }
    return tally(
        deliveries, ["inning", *_TEAM_COLUMNS, phase(last_overs)], additive_aggs
    )


def phase_stats(phases: DataFrame) -> DataFrame:
    """Return scoring per innings and phase, from `phase_tally` joined to the match season."""
    metric_cols = [
        "balls",
        "runs",
        "batting_runs",
        "extras",
        "wickets",
        "fours",
        "sixes",
    ]
    run_rate = per_over("runs", "balls").alias("run_rate")
    return phases.select(
        *INNINGS_COLUMNS, *_TEAM_COLUMNS, "phase", *metric_cols, run_rate
    )


def venue_stats(phases: DataFrame) -> DataFrame:
    """Compute scoring per venue and innings number, from `phase_tally` joined to venue and city."""
    venue_df = aggregate(
        phases,
        ["venue", "city", "inning"],
        matches_played=count_distinct("match_id"),
        total_runs=F.sum("runs"),
        batting_runs=F.sum("batting_runs"),
        extra_runs=F.sum("extras"),
        **sum_columns("wickets", "fours", "sixes"),
        balls_bowled=F.sum("balls"),
    )
    rate_cols = {
        "avg_runs_per_match": mean_per("total_runs", "matches_played"),
        "avg_wickets_per_match": mean_per("wickets", "matches_played"),
        "run_rate": per_over("total_runs", "balls_bowled"),
    }
    return venue_df.withColumns(rate_cols)
