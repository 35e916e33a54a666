"""Deduplication of reloaded and rescored deliveries to one row per ball."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct

from creaseline.operators.lookup import SparseLookup
from creaseline.operators.relational import aggregate, all_of, union_all
from creaseline.schemas import BALL_KEY, BRONZE_DELIVERIES
from creaseline.silver.records import find_overs_with_duplicates, drop_null_ball_keys
from creaseline.sources.catalog import Namespace


def deduplicate_by_frequency(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the most frequent version of each key, with per-key `copies` and `versions` counts.

    Ties go to the smallest version, compared column by column with nulls last. Both steps are
    aggregations, so duplicates of a hot key are combined before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    tie_breakers = [expr for name in value_columns for expr in (isnull(name), name)]
    most_frequent = aggregate(
        aggregate(df, df.columns, copies=count("*")),
        key,
        kept=F.min(struct(-col("copies"), *tie_breakers)),
        copies=F.sum("copies"),
        versions=count("*"),
    )
    return most_frequent.select(
        *key, *[f"kept.{name}" for name in value_columns], "copies", "versions"
    )


def split_and_deduplicate_balls(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the balls from duplicate-free overs and the deduplicated balls from all other overs.

    Few overs contain duplicates, and they can be identified from the keys alone. Only their rows
    are compared on all columns.
    """
    balls = drop_null_ball_keys(deliveries.select(BRONZE_DELIVERIES.names))
    overs_with_duplicates = find_overs_with_duplicates(balls)
    unique_balls, candidates = (
        overs_with_duplicates.join(balls, how) for how in ("left_anti", "left_semi")
    )
    default_counts = dict.fromkeys(["copies", "versions"], lit(1).cast("long"))
    return unique_balls.withColumns(default_counts), deduplicate_by_frequency(
        candidates, BALL_KEY
    )


def deduplicate_balls(deliveries: DataFrame) -> DataFrame:
    """Return the most frequent version of each ball, dropping rows with an incomplete key."""
    return union_all(split_and_deduplicate_balls(deliveries))


def get_rejected_rows(
    raw: DataFrame, deduplicated: DataFrame, key: Sequence[str] = BALL_KEY
) -> DataFrame:
    """Return raw rows that differ from the retained version or lack a key, each with a `reason`.

    `deduplicated` is the output of `deduplicate_by_frequency`.
    """
    values = struct(*[name for name in raw.columns if name not in key])
    conflicts = deduplicated.filter(col("versions") > 1).select(
        *key, values.alias("kept")
    )
    candidates = SparseLookup(conflicts, key).join(raw, "inner")
    rejected_by_reason = {
        "losing_version": candidates.filter(values != col("kept")),
        "missing_key": raw.filter(~all_of(isnotnull(name) for name in key)),
    }
    return union_all(
        df.select(*raw.columns, lit(reason).alias("reason"))
        for reason, df in rejected_by_reason.items()
    )


def deduplicate(
    deliveries: DataFrame, target: Namespace, table: str = "deliveries"
) -> DataFrame:
    """Publish and return deduplicated balls as `table`; write rejects to `<table>_set_aside`."""
    deduplicated = target.publish(table, deduplicate_balls(deliveries))
    target.replace(f"{table}_set_aside", get_rejected_rows(deliveries, deduplicated))
    return deduplicated
