"""Aggregate expressions with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when all values are null."""
    return zeroifnull(F.sum(column))


def sum_if(condition: Column, name: str) -> Column:
    """Sum a column over the rows that meet a condition."""
    return total(when(condition, col(name)))


def first_row_by(
    sort_keys: Sequence[Column | str], value_columns: Sequence[str]
) -> Column:
    """Return the group's first row as a struct, ordered by `sort_keys` with nulls first.

    The value columns break ties, so the result is deterministic regardless of partitioning.
    """
    return F.min(struct(*sort_keys, *value_columns))
