"""Star schema for BI tools: match and delivery facts with player, team and venue dimensions.

Surrogate keys are hashes of the names, so they are assigned without shuffling the facts, however
large the dimensions are. A name gets a different key only if its hash collides with one already
assigned, and only these few names need a lookup.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when, xxhash64

from creaseline.functions.parsing import is_present
from creaseline.operators.lookup import Lookup
from creaseline.operators.relational import aggregate, union_all
from creaseline.sources.catalog import Namespace, run_concurrently
from creaseline.sources.scratch import materialize

DIMENSIONS = {
    "player": (
        "batter",
        "bowler",
        "non_striker",
        "player_dismissed",
        "fielder",
        "player_of_match",
    ),
    "team": ("batting_team", "bowling_team", "team1", "team2", "toss_winner", "winner"),
    "venue": ("venue",),
}
FACTS = ("fact_matches", "fact_deliveries")


def proposed_key(name: str, attempt: int = 0) -> Column:
    """Return a candidate surrogate key, salted with `attempt` to resolve hash collisions."""
    return xxhash64(name, lit(attempt))


def _cells(dfs: list[DataFrame], columns: list[str], alias: str) -> DataFrame:
    """Unpivot `columns` into one column named `alias`, skipping any that a DataFrame lacks."""
    return union_all(
        rows.select(explode(array(*available_cols)).alias(alias))
        for rows in dfs
        if (available_cols := [name for name in columns if name in rows.columns])
    )


class StarSchema:
    """Manages `dim_player`, `dim_team`, `dim_venue`, `fact_matches` and `fact_deliveries`."""

    def __init__(self, target: Namespace):
        self._target = target

    def load(self, number: int, matches: DataFrame, deliveries: DataFrame) -> None:
        """Insert new dimension members, then overwrite the fact tables from these raw rows.

        Null, '' and 'NA' are treated as missing names. Keys never change, so loads are idempotent.
        """
        facts = [matches, deliveries]
        dimension_loads = [
            partial(self._extend, dimension, number, facts) for dimension in DIMENSIONS
        ]
        run_concurrently(self._target.spark, dimension_loads)
        for dimension, columns in DIMENSIONS.items():
            dimension_df = self._target.read(f"dim_{dimension}").select(
                "name", "member_key"
            )
            collision_lookup = Lookup(
                dimension_df.filter(col("member_key") != proposed_key("name")), ["name"]
            )
            facts = [
                _with_surrogate_keys(rows, columns, collision_lookup) for rows in facts
            ]
        self._target.replace_all(dict(zip(FACTS, facts, strict=True)))

    def members(self) -> DataFrame:
        """Return each `dimension` and `name` with its `first_load` and `member_key`."""
        return union_all(
            self._target.read(f"dim_{dimension}").withColumn(
                "dimension", lit(dimension)
            )
            for dimension in DIMENSIONS
        )

    def uses(self) -> DataFrame:
        """Count the fact tables' foreign key references per `dimension` and `member_key`."""
        facts = [self._target.read(table) for table in FACTS]
        foreign_keys_df = union_all(
            _cells(facts, [f"{name}_key" for name in columns], "member_key").withColumn(
                "dimension", lit(dimension)
            )
            for dimension, columns in DIMENSIONS.items()
        )
        return aggregate(
            foreign_keys_df.dropna(), ["dimension", "member_key"], uses=F.count("*")
        )

    def _extend(self, dimension: str, number: int, facts: list[DataFrame]) -> None:
        target, table = self._target, f"dim_{dimension}"
        if not target.has(table):
            schema = "name string, first_load int, member_key long"
            target.replace(table, target.spark.createDataFrame([], schema))
        pending_df = (
            _cells(facts, DIMENSIONS[dimension], "name")
            .filter(is_present("name"))
            .distinct()
        )
        for attempt in count():
            pending_df = materialize(
                pending_df.join(target.read(table), "name", "left_anti")
            )
            if pending_df.isEmpty():
                return
            key = proposed_key("name", attempt).alias("member_key")
            candidates_df = aggregate(
                pending_df, [key], name=F.min("name"), first_load=lit(number)
            )
            target.append(
                table, candidates_df.join(target.read(table), "member_key", "left_anti")
            )


def _with_surrogate_keys(
    rows: DataFrame, columns: tuple[str, ...], collision_lookup: Lookup
) -> DataFrame:
    """Replace each of `columns` present in `rows` with its surrogate key, `<column>_key`."""
    for column in (name for name in columns if name in rows.columns):
        joined_df = collision_lookup.join(rows.withColumn("name", col(column)), "left")
        key = when(is_present("name"), coalesce("member_key", proposed_key("name")))
        rows = joined_df.withColumn(column, key).withColumnRenamed(
            column, f"{column}_key"
        )
        rows = rows.drop("name", "member_key")
    return rows
