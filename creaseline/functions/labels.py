"""Flags, buckets and keys derived from other columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, greatest, least, lit, when


def is_true(condition: Column) -> Column:
    """Treat a null condition as false so that it can be safely negated."""
    return condition.eqNullSafe(True)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 otherwise, so that it can be summed."""
    return is_true(condition).cast("int")


def band_flag(name: str, lower_bound: int, below: int | None = None) -> Column:
    """Flag values that are at least `lower_bound` and less than `below`, if given."""
    meets_minimum = col(name) >= lower_bound
    return flag(meets_minimum if below is None else meets_minimum & (col(name) < below))


def value_for_category(name: str, category: str, label: str) -> Column:
    """Return column `name` where column `category` equals `label`, and null otherwise."""
    return when(col(category) == label, col(name))


def bucket_label(name: str, upper_bounds: Mapping[str, float], default: str) -> Column:
    """Return the first label whose upper bound is >= the value; `default` if null or unmatched."""
    candidates = [
        when(col(name) <= bound, label) for label, bound in upper_bounds.items()
    ]
    return coalesce(*candidates, lit(default))


def pair_key(first: str, second: str) -> Column:
    """Build an order-independent key: both values in code point order, joined by '_'.

    Null values are skipped.
    """
    both_present = col(first).isNotNull() & col(second).isNotNull()
    return concat_ws(
        "_", least(first, second), when(both_present, greatest(first, second))
    )
