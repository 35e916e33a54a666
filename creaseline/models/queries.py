"""Entry points for running ratings, forecasts and comparisons on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.models import circuits, expectancy, forecasts, impact, ratings, styles
from creaseline.sources.catalog import Namespace
from creaseline.sources.raw import RawTables


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly team Elo ratings from match results and opponent strength."""
    return ratings.compute_elo_ratings(RawTables(spark, data_dir).matches)


def player_duel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank over their matchups, so beating strong players counts more."""
    return ratings.compute_duel_ranks(RawTables(spark, data_dir).deliveries)


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate batters and bowlers against an average opponent, shrinking small samples to the mean."""
    return ratings.compute_adjusted_ratings(RawTables(spark, data_dir).deliveries)


def player_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into connected components of teammates and opponents."""
    return circuits.player_circuits(RawTables(spark, data_dir).deliveries)


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected remaining first-innings runs by over and wickets down."""
    return expectancy.run_expectancy(RawTables(spark, data_dir).deliveries)


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five batters with the closest scoring profiles to each qualifying batter."""
    return styles.find_similar_batters(
        styles.build_batter_profiles(RawTables(spark, data_dir).deliveries)
    )


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster qualifying batters into four styles by scoring profile."""
    return styles.cluster_batter_styles(
        styles.build_batter_profiles(RawTables(spark, data_dir).deliveries)
    )


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a win probability model and score every chase after each over."""
    raw = RawTables(spark, data_dir)
    return forecasts.chase_win_probability(
        raw.deliveries, raw.matches, Namespace.scratch(spark)
    )


def first_innings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to forecast the first-innings total from the state after ten overs."""
    raw = RawTables(spark, data_dir)
    return forecasts.first_innings_forecast(
        raw.deliveries, raw.matches, Namespace.scratch(spark)
    )


def match_winner_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict the winner from pre-match features."""
    raw = RawTables(spark, data_dir)
    return forecasts.match_winner_forecast(raw.matches, Namespace.scratch(spark))


def player_win_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the win probability added by each batter and bowler per season."""
    raw = RawTables(spark, data_dir)
    return impact.win_impact(raw.deliveries, raw.matches, Namespace.scratch(spark))
