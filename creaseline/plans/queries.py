"""Publishing job entry points. Each reads a directory of raw tables into a new namespace."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from creaseline.gold.tables import GOLD_TABLES, build_gold_tables
from creaseline.plans.audit import audit_layers, audit_tables, reconcile_control_totals
from creaseline.plans.documents import flatten_documents, match_documents
from creaseline.plans.export import export_by_season, export_json
from creaseline.plans.layers import Layers
from creaseline.plans.refresh import LAYER_TABLES, Refresh, run_refresh
from creaseline.plans.star import StarSchema
from creaseline.quality import curation
from creaseline.schemas import RAW_TABLES
from creaseline.silver.cleaning import (
    MATCH_FILL_VALUES,
    clean_matches,
    enrich_deliveries,
    build_silver_frames,
)
from creaseline.sources.catalog import Namespace
from creaseline.sources.raw import RawTables
from creaseline.sources.scratch import cached, materialize


def _prepare_bronze(spark: SparkSession, data_dir: str) -> tuple[Namespace, list[str]]:
    """Register both bronze tables in a new namespace and return it with the table names."""
    target = Namespace.scratch(spark)
    raw = RawTables(spark, data_dir)
    tables = ("bronze_matches", "bronze_deliveries")
    return target, [
        target.register(table, raw.path(table), RAW_TABLES[table]) for table in tables
    ]


def _prepare_silver(spark: SparkSession, data_dir: str) -> Refresh:
    target, bronze_tables = _prepare_bronze(spark, data_dir)
    refresh = Refresh(target)
    refresh.publish_silver(*bronze_tables)
    return refresh


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both silver tables and report their row and column counts."""
    return audit_tables(_prepare_silver(spark, data_dir).silver, LAYER_TABLES["silver"])


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the eleven gold tables from stored silver tables and report their row counts."""
    refresh = _prepare_silver(spark, data_dir)
    refresh.publish_gold()
    return audit_tables(refresh.gold, LAYER_TABLES["gold"]).drop("column_count")


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and then gold in one run and report row counts for all thirteen tables."""
    target, bronze_tables = _prepare_bronze(spark, data_dir)
    return run_refresh(spark, *bronze_tables, target.name).drop("attempt")


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the scorecards, resume it, and report which attempt wrote each table."""
    target, bronze_tables = _prepare_bronze(spark, data_dir)
    first_attempt = Refresh(target)
    first_attempt.publish_silver(*bronze_tables)
    first_attempt.publish_gold(
        ["match_summary", "batting_scorecard", "bowling_scorecard"]
    )
    return run_refresh(spark, *bronze_tables, target.name, resume=True)


def gold_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold, then reconcile each gold table's control total with silver."""
    refresh = _prepare_silver(spark, data_dir)
    refresh.publish_gold()
    return reconcile_control_totals(refresh.silver, refresh.gold)


def publish_ball_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven ball-level gold tables from one cached input, and audit them."""
    target = Namespace.scratch(spark)
    table_names = [name for name, table in GOLD_TABLES.items() if table.tally]
    silver_dfs = build_silver_frames(RawTables(spark, data_dir))
    with ExitStack() as stack:
        gold_dfs = build_gold_tables(
            *silver_dfs, table_names, lambda df, _: stack.enter_context(cached(df))
        )
        target.replace_all(gold_dfs)
    return audit_tables(target, table_names).drop("column_count")


def export_season_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched deliveries partitioned by season and return the manifest."""
    enriched_df = enrich_deliveries(*build_silver_frames(RawTables(spark, data_dir)))
    return export_by_season(enriched_df, Namespace.scratch(spark))


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold, then audit the row counts and schemas of all thirteen tables."""
    refresh = _prepare_silver(spark, data_dir)
    refresh.publish_gold()
    return audit_layers(refresh.silver, refresh.gold)


def ingest_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into bronze, quarantine bad lines, and publish silver and gold."""
    layers = Layers.within(Namespace.scratch(spark))
    raw = RawTables(spark, data_dir)
    match_lines = raw.read("match_file_lines")
    delivery_lines = raw.read("delivery_file_lines")
    layers.start_bronze("matches", raw.matches, match_lines)
    layers.start_bronze("deliveries", raw.deliveries, delivery_lines)
    return layers.ingest(match_lines, delivery_lines)


def publish_curated_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish curated and discarded bronze rows, rebuild silver and gold, and reconcile totals."""
    layers = Layers.within(Namespace.scratch(spark))
    raw = RawTables(spark, data_dir)
    curation.publish_matches(raw.matches, layers.bronze)
    curation.publish_deliveries(raw.deliveries, raw.matches, layers.bronze)
    layers.rebuild("silver")
    layers.rebuild("gold")
    metrics_df = layers.measure(curated="bronze_{}", discarded="bronze_{}_discarded")
    checks_df = reconcile_control_totals(layers.silver, layers.gold).drop("gold_total")
    return metrics_df.join(checks_df, "table_name", "left").select(
        *metrics_df.columns, *checks_df.columns[1:]
    )


def export_match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each match's scorecard as a nested JSON document and return the flattened export."""
    raw = RawTables(spark, data_dir)
    documents = match_documents(raw.matches, raw.deliveries)
    return flatten_documents(
        export_json(documents, Namespace.scratch(spark), "match_documents")
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the bronze tables in the catalog and read the matches table by name."""
    target, _ = _prepare_bronze(spark, data_dir)
    return target.read("bronze_matches")


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw matches, then overwrite the table with nulls replaced by defaults."""
    target = Namespace.scratch(spark)
    raw = RawTables(spark, data_dir)
    target.replace("matches", raw.matches)
    return target.publish("matches", raw.matches.fillna(MATCH_FILL_VALUES))


def overwrite_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw matches, then overwrite the table with a narrower, typed schema."""
    target = Namespace.scratch(spark)
    raw = RawTables(spark, data_dir)
    target.replace("matches", raw.matches)
    typed_df = clean_matches(raw.matches).select(
        "id", "season", "result_margin", "is_super_over"
    )
    return target.publish("matches", typed_df)
