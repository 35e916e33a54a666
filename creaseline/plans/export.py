"""Export tables as plain file directories for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from creaseline.functions.measures import total
from creaseline.operators.relational import aggregate
from creaseline.sources.catalog import Namespace


def export_by_season(
    enriched_df: DataFrame, target: Namespace, table: str = "season_export"
) -> DataFrame:
    """Overwrite the export in `target.folder(table)` and return a manifest read from its files.

    Partition directories are named `season=<label>`; null and empty seasons share one, which reads
    back as null. Deliveries are not repartitioned by season, as that would limit write parallelism.
    """
    target.replace(table, enriched_df, partition_by="season")
    # An explicit schema prevents a partition value such as '2016' from being inferred as a number.
    exported_df = target.spark.read.load(
        target.folder(table), target.table_format, enriched_df.schema
    )
    return aggregate(
        exported_df,
        ["season"],
        row_count=count("*"),
        matches=count_distinct("match_id"),
        total_runs=total("total_runs"),
    )


def export_json(df: DataFrame, target: Namespace, name: str) -> DataFrame:
    """Overwrite `target.folder(name)` with JSON Lines, keeping null fields, and read it back."""
    df.write.json(target.folder(name), mode="overwrite", ignoreNullFields=False)
    return target.spark.read.json(target.folder(name), df.schema, mode="FAILFAST")
