"""Feed jobs that read a directory of raw tables and write to a new scratch namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.feeds.backfill import backfill_standings
from creaseline.feeds.batter_seasons import update_batter_seasons
from creaseline.feeds.history import match_versions
from creaseline.feeds.past_standings import standings_history
from creaseline.plans.audit import GoldSnapshot
from creaseline.sources.catalog import Namespace
from creaseline.sources.raw import RawTables


def match_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each match record with its validity interval."""
    history = match_versions(RawTables(spark, data_dir).read("match_feed"))
    return Namespace.scratch(spark).publish("match_history", history)


def incremental_batter_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store season batting totals, update them from both feeds and return the changes."""
    raw = RawTables(spark, data_dir)
    feeds = raw.read("match_feed"), raw.read("ball_feed")
    return update_batter_seasons(
        Namespace.scratch(spark), raw.matches, raw.deliveries, *feeds
    )


def backfill_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the standings, then backfill only the seasons affected by the match feed."""
    raw = RawTables(spark, data_dir)
    return backfill_standings(
        Namespace.scratch(spark), raw.matches, raw.read("match_feed")
    )


def standings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings history, with one row per team, season and validity interval."""
    raw = RawTables(spark, data_dir)
    return standings_history(raw.matches, raw.read("match_feed"))
