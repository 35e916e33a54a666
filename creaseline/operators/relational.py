"""Relational DataFrame helpers shared across jobs."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping, inline, rank, struct, when
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each expression or column name to its key in the mapping."""
    return [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def aggregate(
    rows: DataFrame, keys: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Group by `keys`, including null keys, and compute the measures in the order given."""
    return rows.groupBy(*keys).agg(*alias_columns(measures))


def aggregate_with_distinct_values(
    rows: DataFrame,
    keys: Sequence[str],
    detail_keys: Sequence[str],
    distinct_col: str,
    /,
    **measures: Column,
) -> DataFrame:
    """Aggregate by `keys` and `detail_keys`, plus one row per `keys` and `distinct_col` value.

    Each grouping set is null in the other's columns. Rolling up to `keys` gives the totals and a
    distinct count from one scan, without a join and without collecting a set in a single task.
    """
    grouped = rows.groupingSets(
        [[*keys, *detail_keys], [*keys, distinct_col]],
        *keys,
        *detail_keys,
        distinct_col,
    )
    is_measure_row = grouping(distinct_col) == 1
    return grouped.agg(
        *[when(is_measure_row, value).alias(name) for name, value in measures.items()]
    )


def sum_columns(*names: str) -> dict[str, Column]:
    """Return a sum expression for each column, keyed by column name."""
    return {name: F.sum(name) for name in names}


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns in order; values that fail to cast become null."""
    casts = [
        f"try_cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema
    ]
    return rows.selectExpr(*casts)


def empty_like(rows: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of a table or stream, without reading it."""
    null_exprs = [f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in rows.dtypes]
    return rows.sparkSession.range(1).selectExpr(*null_exprs).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_roles(*roles: Mapping[str, Column | str]) -> Column:
    """Explode each row into one row per role in a `select`, like a union with a single scan."""
    return inline(array(*[struct(*alias_columns(role)) for role in roles]))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    right_keys_df = right.select(alias_columns({f"_right_{key}": key for key in keys}))
    join_condition = all_of(col(key).eqNullSafe(col(f"_right_{key}")) for key in keys)
    return left.join(right_keys_df, join_condition, how)


def top_n_per_group(
    rows: DataFrame, group_col: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group, including ties, with their rank as `position`.

    Spark applies the limit in each task before the shuffle, so no task collects an entire group.
    """
    position = rank().over(Window.partitionBy(group_col).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= n)


def rank_from_counts(
    count_col: str, group_col: Column | str, order_by: Column
) -> Column:
    """Compute the rank shared by each value's rows from a histogram with one row per value."""
    return (
        F.sum(count_col).over(Window.partitionBy(group_col).orderBy(order_by))
        - col(count_col)
        + 1
    )
