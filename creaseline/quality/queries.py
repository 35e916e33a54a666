"""Data quality queries that run on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.operators.relational import union_all
from creaseline.quality import (
    consistency,
    curation,
    duplicates,
    players,
    profile,
    validation,
    venues,
)
from creaseline.schemas import BALL_KEY
from creaseline.sources.catalog import Namespace
from creaseline.sources.raw import RawTables


def validate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine match records that would distort the gold tables, and list their failed rules."""
    validated = validation.check_matches(RawTables(spark, data_dir).matches)
    quarantined = validation.quarantine(validated, Namespace.scratch(spark), "matches")
    return quarantined.select("id", "failed_rules")


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine balls with null keys, invalid values or no match, and list their failed rules."""
    raw = RawTables(spark, data_dir)
    validated = validation.check_deliveries(raw.deliveries, raw.matches)
    quarantined = validation.quarantine(
        validated, Namespace.scratch(spark), "deliveries"
    )
    return quarantined.select(*BALL_KEY, "failed_rules")


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per ball, writing rejected versions and null-key rows to a separate table."""
    return duplicates.deduplicate(
        RawTables(spark, data_dir).deliveries, Namespace.scratch(spark)
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned balls, matches without balls, and duplicate ids that would fan out a join."""
    raw = RawTables(spark, data_dir)
    return consistency.match_coverage(raw.matches, raw.deliveries)


def over_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List overs with missing balls, the wrong number of legal balls or multiple bowlers."""
    return consistency.find_suspect_overs(RawTables(spark, data_dir).deliveries)


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each result and margin from the deliveries and compare them with the match record."""
    raw = RawTables(spark, data_dir)
    return consistency.reconcile_results(raw.matches, raw.deliveries)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column: nulls, placeholders, distinct values and skew."""
    raw = RawTables(spark, data_dir)
    tables = ("bronze_matches", "bronze_deliveries")
    return union_all(
        profile.profile_columns(raw.read(table), table) for table in tables
    )


def venue_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a venue to one canonical name."""
    return venues.resolve_venue_variants(RawTables(spark, data_dir).matches)


def player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve names that differ by typos, case or punctuation to one identity per player."""
    raw = RawTables(spark, data_dir)
    return players.resolve_players(raw.deliveries, raw.matches)


def curated_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned bronze matches: one row per id, canonical venues and no placeholders."""
    return curation.publish_matches(
        RawTables(spark, data_dir).matches, Namespace.scratch(spark)
    )


def curated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned bronze deliveries: one row per ball, canonical names and one-based overs."""
    raw = RawTables(spark, data_dir)
    return curation.publish_deliveries(
        raw.deliveries, raw.matches, Namespace.scratch(spark)
    )
