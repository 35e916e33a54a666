"""Joins between a large, possibly skewed DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from creaseline.sources.scratch import checkpoint_with_metrics

BROADCAST_BYTES = 64 * 2**20
# Hash table overhead per row, in bytes.
_ROW_OVERHEAD = 48
_BROADCAST_TASKS = 8


class Lookup:
    """A lookup table of `entries` joined on `join_keys`, checkpointed for reuse.

    The table is broadcast if its estimated size is small and the session allows broadcast joins.
    Otherwise each key is salted into `salts` buckets. Salting also forces a fresh shuffle of both
    sides, which adaptive query execution needs in order to split any remaining skewed key.
    """

    def __init__(self, entries: DataFrame, join_keys: Sequence[str], salts: int = 4):
        size_bytes = F.sum(
            octet_length(struct(*entries.columns).cast("string")) + _ROW_OVERHEAD
        )
        entries, metrics = checkpoint_with_metrics(entries, size=size_bytes)
        threshold = entries.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        self.is_small = (
            metrics["size"] or 0
        ) <= BROADCAST_BYTES and not threshold.startswith("-")
        self.entries = entries
        self._keys = list(join_keys)
        self._salts = salts

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        """Join `rows` to the entries (inner, left, semi or anti), with the left columns first."""
        if self.is_small:
            broadcast_entries = broadcast(self.entries.coalesce(_BROADCAST_TASKS))
            joined = rows.join(broadcast_entries, self._keys, how)
        else:
            # Partition IDs split identical rows (unlike a hash) and are retry-safe (unlike rand).
            salted_rows = rows.withColumn("_salt", spark_partition_id() % self._salts)
            salted_entries = self.entries.withColumn(
                "_salt", explode(lit([*range(self._salts)]))
            )
            joined = salted_rows.join(
                salted_entries.hint("merge"), [*self._keys, "_salt"], how
            )
        lookup_cols = [
            name for name in joined.columns if name not in {*rows.columns, "_salt"}
        ]
        return joined.select(*rows.columns, *lookup_cols)


class SparseLookup(Lookup):
    """A lookup whose first join key has few distinct values, such as many balls of a few matches.

    If the entries are too large to broadcast but those values are not, only rows matching one of
    the values are shuffled. A left or anti join then reads the rows twice.
    """

    def __init__(self, entries: DataFrame, join_keys: Sequence[str], salts: int = 4):
        super().__init__(entries, join_keys, salts)
        self.is_sparse = False
        if len(join_keys) > 1 and not self.is_small:
            self._concerned = Lookup(
                self.entries.select(join_keys[0]).distinct(), join_keys[:1]
            )
            self.is_sparse = self._concerned.is_small

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        joined = self.join_concerned(rows, how)
        if self.is_sparse and how in ("left", "left_anti"):
            return joined.unionByName(self.unconcerned(rows), allowMissingColumns=True)
        return joined

    def join_concerned(self, rows: DataFrame, how: str) -> DataFrame:
        """Join `rows` to the entries, pre-filtering on the first join key if `is_sparse`."""
        if self.is_sparse:
            rows = self._concerned.join(rows, "left_semi")
        return super().join(rows, how)

    def unconcerned(self, rows: DataFrame) -> DataFrame:
        """Return rows unmatched on the first join key, without a shuffle. Requires `is_sparse`."""
        return self._concerned.join(rows, "left_anti")


class KeySet:
    """The distinct `values` of a key, used to filter other DataFrames by that key."""

    def __init__(self, rows: DataFrame, key: Column):
        self._lookup = Lookup(rows.select(key.alias("_key")).distinct(), ["_key"])
        self.values, self.is_small = self._lookup.entries, self._lookup.is_small

    def only(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key is in the set."""
        return self._lookup.join(rows.withColumn("_key", key), "left_semi").drop("_key")

    def without(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key is null or not in the set."""
        return self._lookup.join(rows.withColumn("_key", key), "left_anti").drop("_key")

    def scan(self, files: DataFrame, key: str) -> DataFrame:
        """Filter like `only`, adding a min/max key predicate to enable file skipping."""
        min_key, max_key = self.values.agg(F.min("_key"), F.max("_key")).first()
        return self.only(files.filter(col(key).between(min_key, max_key)), col(key))
