"""Build individual gold tables from a raw data directory. `creaseline.plans` publishes them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.gold import batting, bowling
from creaseline.gold.tables import GOLD_TABLES
from creaseline.silver.cleaning import build_silver_frames
from creaseline.sources.catalog import Namespace
from creaseline.sources.raw import RawTables


def _publish(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    gold_df = GOLD_TABLES[table].build(*build_silver_frames(RawTables(spark, data_dir)))
    return Namespace.scratch(spark).publish(table, gold_df)


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every match with its toss outcome and its margin in runs or wickets."""
    return _publish(spark, data_dir, "match_summary")


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every batter's innings: runs, balls, boundaries, strike rate and milestones."""
    return _publish(spark, data_dir, "batting_scorecard")


def bowling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every bowler's innings: balls, runs, wickets, extras, rates and hauls."""
    return _publish(spark, data_dir, "bowling_scorecard")


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each team's wins, losses, no-results and points per season."""
    return _publish(spark, data_dir, "team_season_stats")


def batter_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish season batting totals, rates and milestones per batter and team."""
    return _publish(spark, data_dir, "batter_season_stats")


def bowler_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish season bowling totals, rates and best hauls per bowler and team."""
    return _publish(spark, data_dir, "bowler_season_stats")


def partnership_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish partnership runs per batting pair and innings."""
    return _publish(spark, data_dir, "partnership_stats")


def venue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scoring and wickets per venue and innings number across all seasons."""
    return _publish(spark, data_dir, "venue_stats")


def toss_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish how often the toss winner won the match, by season and decision."""
    return _publish(spark, data_dir, "toss_analysis")


def toss_venue_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish how often the toss winner won the match, by venue and decision."""
    return _publish(spark, data_dir, "toss_venue_analysis")


def phase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scoring in the Powerplay, Middle and Death overs of every innings."""
    return _publish(spark, data_dir, "phase_stats")


def batter_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's highest score, fifties, hundreds and ducks per season."""
    deliveries, matches = build_silver_frames(RawTables(spark, data_dir))
    return batting.batter_milestones(
        batting.batting_tally(deliveries).by(matches, "season")
    )


def bowler_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bowler's best haul and counts of three- and five-wicket hauls per season."""
    deliveries, matches = build_silver_frames(RawTables(spark, data_dir))
    return bowling.bowler_milestones(
        bowling.bowling_tally(deliveries).by(matches, "season")
    )
