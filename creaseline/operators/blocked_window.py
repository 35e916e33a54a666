"""Ordered window functions for keys with too many rows for one task.

A standard window sorts all rows of a key in a single task. This module splits each key into
consecutive blocks, such as calendar months. One window runs within each block, and a second window
over one summary row per block computes the values carried across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    struct,
    zeroifnull,
)

from creaseline.operators.relational import aggregate, alias_columns

ROLLING_CHUNK_SIZE = 4096


@dataclass(frozen=True, eq=False)
class BlockedFunction:
    """A window function in stages: per-block `summary`, cross-block `carry`, per-row `finish`."""

    summary: Column
    carry: Callable[[Column], Column]
    finish: Callable[[Column], Column]


class BlockedWindow:
    """A window partitioned by `keys`, sorted ascending by `order_by` and evaluated in blocks.

    `block` must be non-decreasing in that order. The block and keys must not be null.
    """

    def __init__(
        self, keys: Sequence[str], order_by: Sequence[Column | str], block: Column
    ):
        self._block_key = [*keys, "_block"]
        self._block = block
        self._place = struct(*order_by)
        self._within = Window.partitionBy(*self._block_key).orderBy(*order_by)
        self._across = Window.partitionBy(*keys).orderBy("_block")

    def apply(self, rows: DataFrame, **functions: BlockedFunction) -> DataFrame:
        """Add one column per function. `rows` is read twice, so materialize it if it is expensive."""
        blocked = rows.withColumn("_block", self._block)
        carry_funcs = {
            f"_carry_{name}": function for name, function in functions.items()
        }
        summaries = aggregate(
            blocked, self._block_key, **{c: f.summary for c, f in carry_funcs.items()}
        )
        carries = summaries.withColumns(
            {c: f.carry(col(c)) for c, f in carry_funcs.items()}
        )
        results = {
            name: f.finish(col(f"_carry_{name}")) for name, f in functions.items()
        }
        return blocked.join(carries, self._block_key).select(
            *rows.columns, *alias_columns(results)
        )

    def running_sum(self, value: Column | str) -> BlockedFunction:
        """Compute the cumulative sum through the current row. `value` must not be null."""
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._offset(F.sum(value), F.sum(value).over(running_window))

    def row_number(self) -> BlockedFunction:
        """Compute the 1-based row number as a long."""
        return self._offset(count("*"), F.row_number().over(self._within))

    def rank(self) -> BlockedFunction:
        """Compute the 1-based rank as a long, with gaps after ties."""
        return self._offset(count("*"), F.rank().over(self._within))

    def previous(self, value: Column | str) -> BlockedFunction:
        """Compute `lag(value)`, which is null on the first row. `value` must not be null."""
        return BlockedFunction(
            max_by(value, self._place),
            lambda last_value: lag(last_value).over(self._across),
            lambda carry: coalesce(lag(value).over(self._within), carry),
        )

    def following(self, value: Column | str) -> BlockedFunction:
        """Compute `lead(value)`, which is null on the last row. `value` must not be null."""
        return BlockedFunction(
            min_by(value, self._place),
            lambda first_value: lead(first_value).over(self._across),
            lambda carry: coalesce(lead(value).over(self._within), carry),
        )

    def _offset(self, per_block: Column, within_block: Column) -> BlockedFunction:
        preceding_blocks = self._across.rowsBetween(Window.unboundedPreceding, -1)
        return BlockedFunction(
            per_block,
            lambda block_total: zeroifnull(F.sum(block_total).over(preceding_blocks)),
            lambda carry: carry + within_block,
        )


def compute_rolling_sums(
    rows: DataFrame,
    key: str,
    row_num_col: str,
    window_size: int,
    value_cols: Mapping[str, str],
    chunk_size: int = ROLLING_CHUNK_SIZE,
) -> DataFrame:
    """Sum `value_cols` over trailing windows of `window_size` consecutively numbered rows.

    Rows are split into chunks of `chunk_size`, and boundary rows are replicated to later chunks.
    """
    own_chunk = expr(f"{row_num_col} DIV {chunk_size}")
    last_chunk = expr(f"({row_num_col} + {window_size - 1}) DIV {chunk_size}")
    window = (
        Window.partitionBy(key, "_chunk")
        .orderBy(row_num_col)
        .rowsBetween(1 - window_size, 0)
    )
    return (
        rows.withColumn("_chunk", explode(sequence(own_chunk, last_chunk)))
        .withColumns(
            {name: F.sum(value).over(window) for name, value in value_cols.items()}
        )
        .filter(col("_chunk") == own_chunk)
        .drop("_chunk")
    )
