"""Season aggregates maintained incrementally as individual matches change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnull, lit, when, xxhash64

from creaseline.operators.lookup import KeySet
from creaseline.operators.relational import (
    aggregate,
    join_null_safe,
    alias_columns,
    sum_columns,
    union_all,
)
from creaseline.sources.catalog import Namespace
from creaseline.sources.ranged import PARTITION_ROWS, RangeTable
from creaseline.sources.scratch import cached, checkpoint

# Updates to totals are hash-distributed, so their partitions are smaller by this factor.
TOTALS_PARTITION_FACTOR = 50


class SeasonTotals:
    """Aggregate table `name`, summing `measures` by season and `keys`. The last key is the team.

    `<name>_by_match` stores each match's contribution to each group, and `<name>_changes` stores
    the changes from the last update. Contributions are DataFrames of `match_id`, `season`, the keys
    and non-null measures. An update subtracts a match's old contributions and adds its new ones,
    so it does not read other matches or teams. Null is a valid grouping key, and a group exists as
    long as its contribution count (`shares`) is positive.
    """

    def __init__(
        self,
        target: Namespace,
        name: str,
        keys: Sequence[str],
        measures: Sequence[str],
        partition_rows: int = PARTITION_ROWS,
    ):
        self._target = target
        self._changes = f"{name}_changes"
        self._group = ["season", *keys]
        self._measures = list(measures)
        self._summed = [*measures, "shares"]
        team_season_hash = xxhash64("season", keys[-1])
        self._totals = RangeTable(
            target,
            name,
            team_season_hash,
            1 + partition_rows // TOTALS_PARTITION_FACTOR,
        )
        self._shares = RangeTable(
            target, f"{name}_by_match", col("match_id"), partition_rows
        )
        self._decided = target.note(f"{name}.update")

    def start_from(self, contributions: DataFrame) -> None:
        """Initialize the contributions and totals tables if they do not exist."""
        self._finish_update()
        with cached(contributions):
            self._shares.create_if_missing(contributions)
        with_count = self._shares.read().withColumn("shares", lit(1))
        with cached(
            aggregate(with_count, self._group, **sum_columns(*self._summed))
        ) as totals:
            self._totals.create_if_missing(totals)

    def read(self) -> DataFrame:
        """Complete any pending update and return the stored totals."""
        self._finish_update()
        return self._totals.read().drop("shares")

    def restate(self, match_ids: KeySet, contributions: DataFrame) -> DataFrame:
        """Replace all contributions from the given matches and update their old and new groups.

        Returns each group whose totals changed, with its `change` ('insert', 'update' or 'delete')
        and its measures as `old_<measure>` and `new_<measure>`. New rows for both tables are staged
        before either is modified, so an interrupted update is either rolled forward or not applied.
        """
        self._finish_update()
        contributions = checkpoint(contributions)
        changes = self._differences(self._shares.rows_with(match_ids), contributions)
        changes = self._target.publish(self._changes, changes)
        staged = self._shares.stage(
            self._shares.holding(match_ids),
            lambda stored: match_ids.without(stored, self._shares.key).unionByName(
                contributions
            ),
        )
        self._decided.write(staged)
        self._finish_update()

        old_cols, new_cols = (
            [f"{prefix}_{m}" for m in self._measures] for prefix in ("old", "new")
        )
        measure_changes = changes.filter(array(*old_cols) != array(*new_cols))
        return measure_changes.select(*self._group, "change", *old_cols, *new_cols)

    def _differences(
        self, old_contributions: DataFrame, new_contributions: DataFrame
    ) -> DataFrame:
        """Return old and new totals for the groups changed by replacing these contributions."""

        def select_signed(df: DataFrame, sign: int, *prefixes: str) -> DataFrame:
            columns = {
                f"{p}_{name}": sign * col(name)
                for p in prefixes
                for name in self._summed
            }
            return df.select(*self._group, *alias_columns(columns))

        deltas = union_all(
            select_signed(df.withColumn("shares", lit(1)), sign, "new")
            for df, sign in [(old_contributions, -1), (new_contributions, 1)]
        )
        stored = self._totals.rows_with(KeySet(deltas, self._totals.key))
        old_cols, new_cols = (
            [f"{prefix}_{name}" for name in self._summed] for prefix in ("old", "new")
        )
        combined = union_all([select_signed(stored, 1, "old", "new"), deltas])
        groups = aggregate(combined, self._group, **sum_columns(*old_cols, *new_cols))
        has_contributions = col("new_shares") > 0
        change_type = when(~has_contributions, "delete").when(
            isnull("old_shares"), "insert"
        )
        new_values = {name: when(has_contributions, col(name)) for name in new_cols}
        changed_groups = groups.filter(array(*old_cols) != array(*new_cols))
        return changed_groups.withColumns(
            {**new_values, "change": change_type.otherwise("update")}
        )

    def _finish_update(self) -> None:
        staged = self._decided.read()
        if not staged:
            return
        changes = self._target.read(self._changes)
        upserts = changes.filter(col("change") != "delete").select(
            *self._group, *alias_columns({name: f"new_{name}" for name in self._summed})
        )

        def apply_changes(stored: DataFrame) -> DataFrame:
            return join_null_safe(
                stored, changes, self._group, "left_anti"
            ).unionByName(upserts)

        self._totals.create_if_missing(upserts.limit(0))
        self._totals.rewrite(self._totals.partitions_of(changes), apply_changes)
        self._shares.commit(staged)
        self._decided.write([])
