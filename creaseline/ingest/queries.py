"""Load bronze tables from the landed file lines in a raw data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creaseline.ingest.csv_lines import load_lines
from creaseline.schemas import BRONZE_DELIVERIES, BRONZE_MATCHES
from creaseline.sources.catalog import Namespace
from creaseline.sources.raw import RawTables


def load_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load match files into a bronze table, quarantining malformed lines."""
    lines = RawTables(spark, data_dir).read("match_file_lines")
    return load_lines(lines, BRONZE_MATCHES, Namespace.scratch(spark), "bronze_matches")


def load_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ball-by-ball files into a bronze table, quarantining malformed lines."""
    lines = RawTables(spark, data_dir).read("delivery_file_lines")
    return load_lines(
        lines, BRONZE_DELIVERIES, Namespace.scratch(spark), "bronze_deliveries"
    )
