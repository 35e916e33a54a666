"""Entry points that run each report on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.reports import (
    cards,
    conditions,
    estimates,
    innings,
    leaderboards,
    teams,
)
from creaseline.sources.catalog import Namespace
from creaseline.sources.raw import RawTables


def top_batters_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten run scorers of each season."""
    raw = RawTables(spark, data_dir)
    return leaderboards.top_batters(raw.deliveries, raw.matches)


def top_bowlers_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten wicket takers of each season."""
    raw = RawTables(spark, data_dir)
    return leaderboards.top_bowlers(raw.deliveries, raw.matches)


def best_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's five highest-scoring batting pairs across all seasons."""
    return leaderboards.best_partnerships(RawTables(spark, data_dir).deliveries)


def fastest_fifties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all fifties and hundreds by the number of balls taken."""
    return leaderboards.fastest_milestones(RawTables(spark, data_dir).deliveries)


def points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by points, then by net run rate."""
    raw = RawTables(spark, data_dir)
    return teams.points_table(raw.deliveries, raw.matches)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return teams.head_to_head(RawTables(spark, data_dir).matches)


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current win streaks."""
    return teams.win_streaks(RawTables(spark, data_dir).matches)


def team_phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's run rates scored and conceded in the three phases, per season."""
    raw = RawTables(spark, data_dir)
    return teams.phase_profiles(raw.deliveries, raw.matches)


def official_batting_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting cards with batting order, and balls faced and dismissals by official rules."""
    return cards.batting_cards(RawTables(spark, data_dir).deliveries)


def official_bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legal balls, maidens, and only the runs and wickets attributed to each bowler."""
    return cards.bowling_figures(RawTables(spark, data_dir).deliveries)


def official_fielding_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catches, stumpings and run-outs per fielder and innings."""
    return cards.fielding_cards(RawTables(spark, data_dir).deliveries)


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score after each over, with the chasing team's lead at the same stage."""
    return innings.over_progression(RawTables(spark, data_dir).deliveries)


def chase_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs needed, balls left and required rate after each ball of a chase."""
    raw = RawTables(spark, data_dir)
    return innings.chase_progress(raw.deliveries, raw.matches)


def fall_of_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score at each wicket and the size of the partnership it ended."""
    return innings.fall_of_wickets(RawTables(spark, data_dir).deliveries)


def hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more wickets on a bowler's consecutive deliveries."""
    return innings.hat_tricks(RawTables(spark, data_dir).deliveries)


def bowling_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the figures for each unbroken bowling spell."""
    return innings.bowling_spells(RawTables(spark, data_dir).deliveries)


def scoring_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring by season, venue and phase, with subtotals for drill-down."""
    raw = RawTables(spark, data_dir)
    return conditions.scoring_subtotals(raw.deliveries, raw.matches)


def venue_par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's first-innings quartiles, highest total and lowest total defended."""
    raw = RawTables(spark, data_dir)
    return conditions.par_scores(raw.deliveries, raw.matches)


def chase_success_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chase success rate by season and target size."""
    return conditions.chase_success(RawTables(spark, data_dir).matches)


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of individual scores for each season."""
    raw = RawTables(spark, data_dir)
    return estimates.score_percentiles(raw.deliveries, raw.matches)


def approx_leading_six_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batters who hit at least 0.1% of all sixes."""
    return estimates.leading_six_hitters(RawTables(spark, data_dir).deliveries)


def approx_season_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per season, and estimate distinct batters, bowlers and matchups from them."""
    raw = RawTables(spark, data_dir)
    sketches = estimates.build_participant_sketches(raw.deliveries, raw.matches)
    stored_sketches = Namespace.scratch(spark).publish("season_sketches", sketches)
    return estimates.estimate_participant_counts(stored_sketches)
