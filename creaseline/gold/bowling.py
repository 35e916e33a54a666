"""Bowling tables: innings and seasons.

All runs and wickets on a delivery are attributed to the bowler, and wides count as balls
bowled. See `creaseline.reports.cards` for figures that follow the Laws of Cricket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    shiftright,
    when,
)

from creaseline.functions.labels import band_flag
from creaseline.functions.measures import total
from creaseline.functions.ratios import decimal_overs, per_over, per_wicket
from creaseline.gold.common import (
    INNINGS_COLUMNS,
    aggregate_across_teams,
    season_totals,
)
from creaseline.operators.relational import aggregate, alias_columns, sum_columns
from creaseline.operators.tally import MatchAggregate, tally
from creaseline.silver.cleaning import DELIVERY_FILL_VALUES

_FIGURES = ("balls_bowled", "runs_conceded", "wickets", "wides", "no_balls")


def bowling_tally(deliveries: DataFrame) -> MatchAggregate:
    """Aggregate silver deliveries per bowler and innings.

    `dot_runs` sums the runs off balls without extras; `overs_bowled_raw` counts overs started.
    """
    extras_type = col("extras_type")
    no_extras = extras_type == DELIVERY_FILL_VALUES["extras_type"]
    additive_aggs = {
        "balls_bowled": count("ball"),
        "runs_conceded": F.sum("total_runs"),
        "wickets": F.sum("is_wicket"),
        "wides": count_if(extras_type == "wides"),
        "no_balls": count_if(extras_type == "noballs"),
        "dot_runs": F.sum(when(no_extras, col("total_runs")).otherwise(0)),
    }
    # Count distinct overs with 64-bit bitmaps. A distinct count would shuffle each over twice.
    group_keys = ["inning", "bowling_team", "bowler"]
    bucket = shiftright("over", 6).alias("word")
    distinct_overs = {"overs": bit_count(bit_or(expr("shiftleft(1L, `over`)")))}
    per_bucket_df = tally(
        deliveries, [*group_keys, bucket], additive_aggs, distinct_overs
    ).rows
    return tally(
        per_bucket_df,
        group_keys,
        sum_columns(*additive_aggs),
        {"overs_bowled_raw": total("overs")},
    )


def _rate_columns() -> dict[str, Column]:
    return {
        "overs_bowled": decimal_overs("balls_bowled"),
        "economy_rate": per_over("runs_conceded", "balls_bowled"),
        "bowling_avg": per_wicket("runs_conceded", "wickets"),
        "bowling_sr": per_wicket("balls_bowled", "wickets"),
    }


def _haul_flags() -> dict[str, Column]:
    return {
        "is_three_wicket_haul": band_flag("wickets", 3, below=5),
        "is_five_wicket_haul": band_flag("wickets", 5),
    }


def _milestone_aggregates() -> dict[str, Column]:
    flags = _haul_flags()
    return {
        "best_bowling_wickets": F.max("wickets"),
        "five_wicket_hauls": F.sum(flags["is_five_wicket_haul"]),
        "three_wicket_hauls": F.sum(flags["is_three_wicket_haul"]),
    }


def bowling_scorecard(innings: DataFrame) -> DataFrame:
    """Build each bowler's innings scorecard from `bowling_tally` joined to the match season."""
    metric_cols = [*_FIGURES, "dot_runs", "overs_bowled_raw"]
    derived_cols = alias_columns(_rate_columns() | _haul_flags())
    return innings.select(
        *INNINGS_COLUMNS, "bowling_team", "bowler", *metric_cols, *derived_cols
    )


def bowler_milestones(innings: DataFrame) -> DataFrame:
    """Compute each bowler's best haul and three- and five-wicket hauls per season, across teams."""
    return aggregate(innings, ["season", "bowler"], **_milestone_aggregates())


def bowler_season_stats(innings: DataFrame) -> DataFrame:
    """Compute season totals per bowler and team, with milestones aggregated across teams."""
    season_df = season_totals(
        innings,
        "bowler",
        "bowling_team",
        **sum_columns(*_FIGURES),
        **_milestone_aggregates(),
    )
    count_cols = ["five_wicket_hauls", "three_wicket_hauls"]
    stats_df = season_df.withColumns(_rate_columns())
    return aggregate_across_teams(
        stats_df, "bowler", "best_bowling_wickets", count_cols
    )
