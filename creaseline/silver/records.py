"""Deduplicated views of the raw matches and deliveries tables.

The gold tables count every raw row, including duplicates. Match progression reports use these
views instead, because a reloaded innings would otherwise double its score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    zeroifnull,
)

from creaseline.functions.laws import is_legal
from creaseline.functions.measures import total
from creaseline.functions.parsing import iso_date
from creaseline.operators.lookup import Lookup, SparseLookup
from creaseline.operators.relational import aggregate, alias_columns
from creaseline.schemas import (
    BALL_KEY,
    BRONZE_DELIVERIES,
    BRONZE_MATCHES,
    INNINGS_KEY,
    OVER_KEY,
)

MATCH_DETAIL_COLUMNS = tuple(name for name in BRONZE_MATCHES.names if name != "id")
BALL_DETAIL_COLUMNS = tuple(
    name for name in BRONZE_DELIVERIES.names if name not in BALL_KEY
)


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash for comparing rows with the same key without shuffling their values.

    Spark's hash skips nulls, so each column's null indicator is hashed as well.
    """
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return expr(f"xxhash64({hash_args})")


def get_unique_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches by id, dropping null ids and ids with conflicting rows."""
    row_hash = fingerprint(MATCH_DETAIL_COLUMNS)
    deduplicated = aggregate(
        matches.dropna(subset=["id"]),
        ["id"],
        **{name: any_value(name) for name in MATCH_DETAIL_COLUMNS},
        _agreed=F.min(row_hash) == F.max(row_hash),
    )
    return (
        deduplicated.filter("_agreed")
        .drop("_agreed")
        .withColumnRenamed("id", "match_id")
    )


def get_dated_matches(matches: DataFrame) -> DataFrame:
    """Return unique matches with `date` parsed, dropping those with a missing or invalid date."""
    return (
        get_unique_matches(matches)
        .withColumn("date", iso_date("date"))
        .dropna(subset=["date"])
    )


def get_decided_matches(matches: DataFrame) -> DataFrame:
    """Return dated matches where the two teams differ and one of them is the winner."""
    team1, team2 = col("team1"), col("team2")
    return get_dated_matches(matches).filter(
        (team1 != team2) & col("winner").isin(team1, team2)
    )


def drop_null_ball_keys(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries with a null match id, innings, over or ball number."""
    return deliveries.dropna(subset=BALL_KEY)


def distinct_balls(
    deliveries: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Return the ball key and requested columns, dropping null keys and exact duplicates.

    Rows that share a key are all kept if they differ in any other column, even an unselected one.
    """
    row_hash = fingerprint(BALL_DETAIL_COLUMNS).alias("_version")
    balls = drop_null_ball_keys(deliveries).select(
        *BALL_KEY, *columns, *alias_columns(derived), row_hash
    )
    return balls.distinct().drop("_version")


def find_overs_with_duplicates(balls: DataFrame) -> Lookup:
    """Find overs that may contain duplicates: those with more rows than distinct ball numbers."""
    distinct_ball_count = bit_count(bit_or(expr("shiftleft(1L, ball)")))
    overs = aggregate(balls, OVER_KEY, repeats=count("*") > distinct_ball_count)
    return SparseLookup(overs.filter("repeats").drop("repeats"), OVER_KEY)


def balls_to_sum(deliveries: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Return the same rows as `distinct_balls`, optimized for aggregating across many balls.

    Only overs with duplicate ball keys are shuffled. The rest can be partially aggregated within
    their input partitions.
    """
    balls = drop_null_ball_keys(deliveries)
    overs_with_duplicates = find_overs_with_duplicates(balls)
    unique_balls = overs_with_duplicates.join(balls, "left_anti").select(
        *BALL_KEY, *columns, *alias_columns(derived)
    )
    return unique_balls.unionByName(
        distinct_balls(
            overs_with_duplicates.join(balls, "left_semi"), *columns, **derived
        )
    )


def aggregate_scoring(
    deliveries: DataFrame, keys: Sequence[str], *extra_columns: str, **measures: Column
) -> DataFrame:
    """Aggregate `runs`, `wickets` and `legal_balls` of distinct balls by the raw columns in `keys`.

    Additional measures may reference the ball key, `total_runs`, `is_wicket` and `extra_columns`.
    """
    detail_columns = [name for name in (*keys, *extra_columns) if name not in BALL_KEY]
    once_each = distinct_balls if "ball" in keys else balls_to_sum
    balls = once_each(
        deliveries, *detail_columns, "total_runs", "is_wicket", legal=is_legal()
    )
    return aggregate(
        balls,
        keys,
        runs=total("total_runs"),
        wickets=total("is_wicket"),
        legal_balls=count_if("legal"),
        **measures,
    )


def aggregate_scoring_by_ball(deliveries: DataFrame) -> DataFrame:
    """Compute `aggregate_scoring` per ball, shuffling and grouping only overs with duplicates."""
    balls = drop_null_ball_keys(deliveries)
    overs_with_duplicates = find_overs_with_duplicates(balls)
    measures = {
        "runs": col("total_runs"),
        "wickets": col("is_wicket"),
        "legal_balls": is_legal(),
    }
    measure_columns = alias_columns(
        {name: zeroifnull(value.cast("long")) for name, value in measures.items()}
    )
    unique_balls = overs_with_duplicates.join(balls, "left_anti").select(
        *BALL_KEY, *measure_columns
    )
    return unique_balls.unionByName(
        aggregate_scoring(overs_with_duplicates.join(balls, "left_semi"), BALL_KEY)
    )


def with_running_score(totals: DataFrame, *order_by: str) -> DataFrame:
    """Add cumulative innings `score`, `wickets_down` and `balls_gone` to over or ball totals.

    Each window partition holds one row per over or ball, regardless of the match's raw row count.
    """
    window = Window.partitionBy(*INNINGS_KEY).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source_columns = {
        "score": "runs",
        "wickets_down": "wickets",
        "balls_gone": "legal_balls",
    }
    return totals.withColumns(
        {name: F.sum(source).over(window) for name, source in source_columns.items()}
    )
