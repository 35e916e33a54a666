"""Batting tables: innings, seasons and partnerships.

Every row with a ball number counts as a ball faced, including wides, and only the striker's
dismissals are counted. See `creaseline.reports.cards` for conventional scorecard figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from creaseline.functions.labels import band_flag, flag, pair_key
from creaseline.functions.laws import FIFTY, HUNDRED, is_boundary, striker_out
from creaseline.functions.measures import first_row_by
from creaseline.functions.ratios import batting_average, percent
from creaseline.gold.common import (
    INNINGS_COLUMNS,
    aggregate_across_teams,
    boundary_counts,
    season_totals,
)
from creaseline.operators.relational import aggregate, alias_columns, sum_columns
from creaseline.operators.tally import MatchAggregate, tally


def batting_tally(deliveries: DataFrame) -> MatchAggregate:
    """Aggregate silver deliveries per batter and innings.

    Finding the first ball makes each task sort its input. To keep those rows narrow, dismissals
    are reduced from a name to a flag, and boundaries are derived from the runs after the sort.
    """
    runs = col("batsman_runs")
    additive_aggs = {
        "runs_scored": F.sum(runs),
        "balls_faced": count("ball"),
        "fours": F.sum(flag(runs == 4)),
        "sixes": F.sum(flag(runs == 6)),
        "boundaries": F.sum(flag(is_boundary())),
        "got_out": F.sum("is_out"),
    }
    non_additive_aggs = {
        "best_ball": F.max(runs),
        "first_ball": first_row_by(
            ["over", "ball"], ["dismissal_kind", "fielder", "bowler"]
        ),
    }
    flagged_df = deliveries.withColumn("is_out", flag(striker_out()))
    # Batter precedes team in the key because the team is equal in nearly all sort comparisons.
    return tally(
        flagged_df,
        ["inning", "batter", "batting_team"],
        additive_aggs,
        non_additive_aggs,
    )


def _milestone_flags() -> dict[str, Column]:
    return {
        "is_fifty": band_flag("runs_scored", FIFTY, below=HUNDRED),
        "is_hundred": band_flag("runs_scored", HUNDRED),
        "is_duck": flag((col("runs_scored") == 0) & (col("got_out") == 1)),
    }


def _milestone_aggregates() -> dict[str, Column]:
    flags = _milestone_flags()
    return {
        "highest_score": F.max("runs_scored"),
        "fifties": F.sum(flags["is_fifty"]),
        "hundreds": F.sum(flags["is_hundred"]),
        "ducks": F.sum(flags["is_duck"]),
    }


def batting_scorecard(innings: DataFrame) -> DataFrame:
    """Build each batter's innings scorecard from `batting_tally` joined to the match season.

    `dismissal_kind`, `fielder` and `dismissed_by` describe the first ball the batter faced.
    """
    derived_cols = {
        "dismissal_kind": "first_ball.dismissal_kind",
        "fielder": "first_ball.fielder",
        "dismissed_by": "first_ball.bowler",
        "strike_rate": percent("runs_scored", "balls_faced"),
        **_milestone_flags(),
    }
    metric_cols = [
        "runs_scored",
        "balls_faced",
        "fours",
        "sixes",
        "boundaries",
        "got_out",
    ]
    return innings.select(
        *INNINGS_COLUMNS,
        "batting_team",
        "batter",
        *metric_cols,
        *alias_columns(derived_cols),
    )


def batter_milestones(innings: DataFrame) -> DataFrame:
    """Compute each batter's highest score, fifties, hundreds and ducks per season, across teams."""
    return aggregate(innings, ["season", "batter"], **_milestone_aggregates())


def batter_season_stats(innings: DataFrame) -> DataFrame:
    """Compute season totals per batter and team, with milestones aggregated across teams."""
    season_df = season_totals(
        innings,
        "batter",
        "batting_team",
        **sum_columns("balls_faced", "runs_scored"),
        highest_score_ball=F.max("best_ball"),
        **sum_columns("fours", "sixes", "boundaries"),
        dismissals=F.sum("got_out"),
        **_milestone_aggregates(),
    )
    rate_cols = {
        "batting_avg": batting_average("runs_scored", "dismissals"),
        "strike_rate": percent("runs_scored", "balls_faced"),
    }
    count_cols = ["fifties", "hundreds", "ducks"]
    stats_df = season_df.withColumns(rate_cols)
    return aggregate_across_teams(stats_df, "batter", "highest_score", count_cols)


def partnership_tally(deliveries: DataFrame) -> MatchAggregate:
    """Aggregate silver deliveries per innings and batting pair, regardless of who was on strike."""
    pair = pair_key("batter", "non_striker").alias("pair")
    additive_aggs = {"partnership_runs": F.sum("batsman_runs"), "balls": count("ball")}
    return tally(
        deliveries, ["inning", "batting_team", pair], additive_aggs | boundary_counts()
    )


def partnership_stats(stands: DataFrame) -> DataFrame:
    """Return each pair's runs off the bat per innings, from `partnership_tally` by season."""
    metric_cols = ["partnership_runs", "balls", "fours", "sixes"]
    strike_rate = percent("partnership_runs", "balls").alias("partnership_sr")
    return stands.select(
        *INNINGS_COLUMNS, "batting_team", "pair", *metric_cols, strike_rate
    )
