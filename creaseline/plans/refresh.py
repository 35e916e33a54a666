"""Full refresh from bronze to silver to gold, resumable per table."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creaseline.gold.tables import GOLD_TABLES, build_gold_tables
from creaseline.operators.relational import union_all
from creaseline.plans.audit import audit_tables
from creaseline.silver.cleaning import SILVER_TABLES, clean_deliveries, clean_matches
from creaseline.sources.catalog import DEFAULT_FORMAT, Namespace, run_concurrently
from creaseline.sources.files import JsonStateFile

LAYER_TABLES = {"silver": tuple(SILVER_TABLES), "gold": tuple(GOLD_TABLES)}


class Refresh:
    """A single refresh attempt, writing to `<target>_silver` and `<target>_gold` by default.

    A table's completion marker is saved only after its write commits, so a partial write is never
    treated as complete. With `resume`, this attempt continues the previous run and skips its
    completed tables. Otherwise it starts a new run and ignores earlier markers.
    The expensive input to the gold tables is a separate step, stored as `<target>.ball_tallies`.
    """

    def __init__(
        self,
        target: Namespace,
        resume: bool = False,
        silver: Namespace | None = None,
        gold: Namespace | None = None,
    ):
        self.silver = silver or target.layer("silver")
        self.gold = gold or target.layer("gold")
        self._target = target
        self._layers = {"silver": self.silver, "work": target, "gold": self.gold}
        run_state = target.note("refresh").read() if resume else None
        run_state = run_state or {"run": uuid.uuid4().hex, "attempt": 0}
        self._start = {"run": run_state["run"], "attempt": run_state["attempt"] + 1}

    def publish_silver(self, bronze_matches: str, bronze_deliveries: str) -> None:
        """Rebuild the silver tables from the named bronze tables."""
        spark = self._target.spark
        silver_dfs = {
            "matches": clean_matches(spark.table(bronze_matches)),
            "deliveries": clean_deliveries(spark.table(bronze_deliveries)),
        }
        self._publish("silver", silver_dfs)

    def publish_gold(self, tables: Iterable[str] = LAYER_TABLES["gold"]) -> None:
        """Rebuild the given gold tables (all by default) from the stored silver tables."""

        def persist_aggregates(
            aggregates_df: DataFrame, partition_by: str
        ) -> DataFrame:
            self._publish(
                "work", {"ball_tallies": aggregates_df}, partition_by=partition_by
            )
            return self._target.read("ball_tallies")

        deliveries = self.silver.read("deliveries")
        matches = self.silver.read("matches")
        pending_tables = self._missing("gold", tables)
        self._publish(
            "gold",
            build_gold_tables(deliveries, matches, pending_tables, persist_aggregates),
        )

    def report(self) -> DataFrame:
        """Return each table's `row_count` and the `attempt` of this run that published it."""
        return union_all(
            audit_tables(self._layers[layer], [table]).select(
                lit(layer).alias("layer"),
                "table_name",
                "row_count",
                lit(self._published_by(layer, table)).cast("int").alias("attempt"),
            )
            for layer, tables in LAYER_TABLES.items()
            for table in tables
        )

    def _publish(
        self, layer: str, dfs: Mapping[str, DataFrame], **write_options: str
    ) -> None:
        def write_table(table: str) -> None:
            self._layers[layer].replace(table, dfs[table], **write_options)
            self._note(layer, table).write(self._start)

        if pending_tables := self._missing(layer, dfs):
            self._target.note("refresh").write(self._start)
            run_concurrently(
                self._target.spark,
                [partial(write_table, table) for table in pending_tables],
            )

    def _missing(self, layer: str, tables: Iterable[str]) -> list[str]:
        namespace = self._layers[layer]
        return [
            t for t in tables if not (self._published_by(layer, t) and namespace.has(t))
        ]

    def _published_by(self, layer: str, table: str) -> int | None:
        marker = self._note(layer, table).read()
        return (
            marker["attempt"]
            if marker and marker["run"] == self._start["run"]
            else None
        )

    def _note(self, layer: str, table: str) -> JsonStateFile:
        return self._target.note(f"refresh.{layer}.{table}")


def run_refresh(
    spark: SparkSession,
    bronze_matches: str,
    bronze_deliveries: str,
    namespace: str,
    table_format: str = DEFAULT_FORMAT,
    location: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Rebuild silver from the named bronze tables, then gold from silver, and report on both.

    Pass `resume` to finish an interrupted run; the bronze tables must not have changed since.
    """
    refresh = Refresh(Namespace(spark, namespace, location, table_format), resume)
    refresh.publish_silver(bronze_matches, bronze_deliveries)
    refresh.publish_gold()
    return refresh.report()
