"""Pre-aggregate deliveries so they can be reported by match columns without a ball-level join.

The matches table grows with the data, so joining it directly would shuffle every delivery. A
match's deliveries are co-located in storage, so they are first aggregated per match, mostly
map-side, and only the aggregates are joined to the matches. The result is equivalent to the
ball-level left join: a match id on n rows multiplies its totals by n, and deliveries without a
match row get null match columns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from creaseline.operators.relational import aggregate, union_all


def _count_match_records(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the records for each match id and combination of `columns`."""
    return aggregate(
        matches, [col("id").alias("match_id"), *columns], _records=count("*")
    )


def _scale_by_record_count(joined_df: DataFrame, totals: Sequence[str]) -> DataFrame:
    weight = coalesce("_records", lit(1))
    return joined_df.withColumns({name: col(name) * weight for name in totals}).drop(
        "_records"
    )


@dataclass(frozen=True, eq=False)
class MatchAggregate:
    """Deliveries aggregated per match. `totals` names the columns that scale with join fan-out."""

    rows: DataFrame
    totals: tuple[str, ...]

    def by(self, matches: DataFrame, *columns: str) -> DataFrame:
        """Join match `columns`, repeating each row per distinct combination for its match."""
        joined_df = self.rows.join(
            _count_match_records(matches, columns), "match_id", "left"
        )
        return _scale_by_record_count(joined_df, self.totals)


def tally(
    deliveries: DataFrame,
    keys: Sequence[Column | str],
    totals: Mapping[str, Column],
    invariant_measures: Mapping[str, Column] | None = None,
) -> MatchAggregate:
    """Aggregate deliveries by match and `keys`.

    `totals` are sums and counts. `invariant_measures` are unaffected by duplicate deliveries,
    such as min, max and distinct counts.
    """
    aggregated_df = aggregate(
        deliveries, ["match_id", *keys], **totals, **(invariant_measures or {})
    )
    return MatchAggregate(aggregated_df, tuple(totals))


# An aggregate and the match columns to break it down by.
Breakdown = tuple[MatchAggregate, tuple[str, ...]]
# Materializes a DataFrame, partitioned by the given column if supported, and returns the result.
Materializer = Callable[[DataFrame, str], DataFrame]


def _assign_column_slots(df: DataFrame) -> dict[str, str]:
    """Map an aggregate's simple-typed columns to shared names of the form `_<type>_<ordinal>`."""
    type_counts, slots = Counter(), {}
    for name, dtype in df.drop("match_id").dtypes:
        if dtype.isalpha():
            type_counts[dtype] += 1
            slots[name] = f"_{dtype}_{type_counts[dtype]}"
    return slots


def join_breakdowns_to_matches(
    breakdowns: Iterable[Breakdown], matches: DataFrame, materializer: Materializer
) -> dict[Breakdown, DataFrame]:
    """Compute `MatchAggregate.by` for every breakdown in one join, persisted by `materializer`.

    The aggregates share columns of the same type, so that a row is not shuffled, sorted and stored
    with a null for every measure of every other aggregate.
    """
    unique_breakdowns = list(dict.fromkeys(breakdowns))

    def tag_and_union(dfs: Iterable[DataFrame]) -> DataFrame:
        return union_all(df.withColumn("_part", lit(i)) for i, df in enumerate(dfs))

    aggregates_df = tag_and_union(
        agg.rows.withColumnsRenamed(_assign_column_slots(agg.rows))
        for agg, _ in unique_breakdowns
    )
    record_counts_df = tag_and_union(
        _count_match_records(matches, columns) for _, columns in unique_breakdowns
    )
    # A match has few records and many aggregate rows, so a hash join is faster than sort-merge.
    build_side_df = record_counts_df.hint("shuffle_hash")
    joined_df = materializer(
        aggregates_df.join(build_side_df, ["_part", "match_id"], "left"), "_part"
    )

    def extract_breakdown(
        index: int, agg: MatchAggregate, columns: Sequence[str]
    ) -> DataFrame:
        slot_to_name = {
            slot: name for name, slot in _assign_column_slots(agg.rows).items()
        }
        breakdown_df = joined_df.filter(col("_part") == index).withColumnsRenamed(
            slot_to_name
        )
        return _scale_by_record_count(breakdown_df, agg.totals).select(
            *agg.rows.columns, *columns
        )

    return {
        breakdown: extract_breakdown(i, *breakdown)
        for i, breakdown in enumerate(unique_breakdowns)
    }
