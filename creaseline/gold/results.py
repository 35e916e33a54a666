"""Gold tables built only from silver matches: summaries, standings and toss analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from creaseline.functions.labels import flag, value_for_category
from creaseline.functions.laws import (
    NO_RESULT,
    WON_RESULTS,
    league_points,
    toss_winner_won,
)
from creaseline.functions.ratios import percent
from creaseline.operators.relational import aggregate, alias_columns, sum_columns

# Silver columns passed through to the match summary, in output order.
_SUMMARY_COLUMNS = (
    "season",
    "match_year",
    "match_month",
    "city",
    "venue",
    "date",
    "team1",
    "team2",
    "toss_winner",
    "toss_decision",
    "winner",
    "result",
    "result_margin",
    "target_runs",
    "target_overs",
    "is_super_over",
    "method",
    "player_of_match",
    "umpire1",
    "umpire2",
)

RECORD_COLUMNS = ("matches_played", "wins", "losses", "no_results")


def winning_margins() -> dict[str, Column]:
    """Split the result margin into one column per unit: runs and wickets."""
    return {
        f"winning_margin_{unit}": value_for_category("result_margin", "result", unit)
        for unit in WON_RESULTS
    }


def match_summary(matches: DataFrame) -> DataFrame:
    """Return every match row with its toss outcome and its margin in runs or wickets."""
    derived_cols = {
        "toss_winner_won_match": flag(toss_winner_won()),
        **winning_margins(),
    }
    return matches.select(
        col("id").alias("match_id"), *_SUMMARY_COLUMNS, *alias_columns(derived_cols)
    )


def team_results(matches: DataFrame, *carried: str) -> DataFrame:
    """Explode each match row into one result row per team, passing through the `carried` columns.

    A match with a result counts as a loss for any team that did not win it, so a tie without a
    winner is a loss for both. A null result is never a loss.
    """
    is_winner = col("team") == col("winner")
    is_no_result = col("result") == NO_RESULT
    result_cols = {
        "matches_played": lit(1),
        "wins": flag(is_winner),
        "losses": flag(~(is_winner | is_no_result)),
        "no_results": flag(is_no_result),
    }
    teams_df = matches.withColumn("team", explode(array("team1", "team2")))
    return teams_df.select(
        col("id").alias("match_id"),
        "season",
        "team",
        *alias_columns(result_cols),
        *carried,
    )


def standings(entries: DataFrame) -> DataFrame:
    """Aggregate `team_results` into each team's win-loss record and league points per season."""
    totals_df = aggregate(entries, ["season", "team"], **sum_columns(*RECORD_COLUMNS))
    return totals_df.withColumn("points", league_points())


def team_season_stats(entries: DataFrame) -> DataFrame:
    """Return the standings with a win percentage that counts abandoned matches as played."""
    return standings(entries).withColumn("win_pct", percent("wins", "matches_played"))


def tosses(matches: DataFrame) -> DataFrame:
    """Select the match columns needed by the toss tables."""
    toss_cols = ["season", "venue", "toss_decision", "toss_winner", "winner"]
    return matches.select(col("id").alias("match_id"), *toss_cols)


def _toss_outcomes(
    matches: DataFrame, group_col: str, count_col: str, wins_col: str, pct_col: str
) -> DataFrame:
    aggs = {count_col: count("*"), wins_col: count_if(toss_winner_won())}
    counts_df = aggregate(matches, [group_col, "toss_decision"], **aggs)
    return counts_df.withColumn(pct_col, percent(wins_col, count_col))


def toss_analysis(matches: DataFrame) -> DataFrame:
    """Compute how often the toss winner won the match, by season and decision."""
    return _toss_outcomes(
        matches, "season", "toss_count", "toss_winner_also_won", "toss_win_match_pct"
    )


def toss_venue_analysis(matches: DataFrame) -> DataFrame:
    """Compute how often the toss winner won the match, by venue and decision."""
    return _toss_outcomes(matches, "venue", "count", "won", "win_pct")
