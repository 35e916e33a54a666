"""Entry points that build silver tables from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.silver import cleaning
from creaseline.sources.catalog import Namespace
from creaseline.sources.raw import RawTables


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed, null-filled matches table."""
    raw = RawTables(spark, data_dir)
    return Namespace.scratch(spark).publish(
        "matches", cleaning.clean_matches(raw.matches)
    )


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed, null-filled deliveries table with its boundary flags."""
    raw = RawTables(spark, data_dir)
    return Namespace.scratch(spark).publish(
        "deliveries", cleaning.clean_deliveries(raw.deliveries)
    )


def enrich_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned deliveries enriched with their match's season, date parts and venue."""
    return cleaning.enrich_deliveries(
        *cleaning.build_silver_frames(RawTables(spark, data_dir))
    )
