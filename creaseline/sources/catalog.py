"""Catalog namespaces for publishing tables and reading them by name."""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creaseline.operators.relational import empty_like
from creaseline.sources.files import JsonStateFile, qualify_path, file_exists
from creaseline.sources.scratch import generate_unique_name, get_checkpoint_dir

DEFAULT_FORMAT = "parquet"
CONCURRENT_WRITES = 12


class Namespace:
    """A catalog schema, `name` or `catalog.name`, with each table in a directory named after it.

    The schema is created if it does not exist, at `location` or the catalog's default location.
    Fixed paths let a job overwrite a table that an earlier run left partially written, and let a
    session without a persistent catalog discover tables written by earlier sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        table_format: str = DEFAULT_FORMAT,
    ):
        if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
            raise ValueError(f"Not a namespace name: {name!r}")
        ddl = f"CREATE SCHEMA IF NOT EXISTS {name}"
        if location:
            spark.sql(
                f"{ddl} LOCATION :location", {"location": qualify_path(spark, location)}
            )
        else:
            spark.sql(ddl)
        self.spark = spark
        self.name = name
        self.location = unquote(spark.catalog.getDatabase(name).locationUri).rstrip("/")
        self.table_format = table_format

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Create an empty namespace in the cluster's shared checkpoint directory."""
        name = generate_unique_name()
        return cls(spark, name, f"{get_checkpoint_dir(spark)}/{name}")

    def layer(self, layer: str) -> Namespace:
        """Return the namespace `<name>_<layer>`, stored under this namespace's directory."""
        return Namespace(
            self.spark, f"{self.name}_{layer}", self.folder(layer), self.table_format
        )

    def qualified(self, table: str) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.name}.{table}"

    def folder(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.location}/{table}"

    def note(self, name: str) -> JsonStateFile:
        """Return a JSON state file for tracking progress, stored alongside the tables."""
        return JsonStateFile(self.spark, self.folder(f"_notes/{name}.json"))

    def register(self, table: str, path: str, schema: StructType | None = None) -> str:
        """Register existing files as an external table in this namespace without copying them."""
        self.spark.catalog.createTable(
            self.qualified(table), path, self.table_format, schema
        )
        return self.qualified(table)

    def has(self, table: str) -> bool:
        """Return whether the table exists, re-registering it if an earlier session committed it."""
        catalog = self.spark.catalog
        if catalog.tableExists(self.qualified(table)):
            return True
        if not file_exists(self.spark, f"{self.folder(table)}/_SUCCESS"):
            return False
        try:
            name = self.register(table, self.folder(table))
        except AnalysisException as error:
            # An empty partitioned table has no data files to infer its schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return False
        if any(column.isPartition for column in catalog.listColumns(name)):
            catalog.recoverPartitions(name)
        return True

    def find(self, table: str) -> str:
        """Return the table's qualified name, or raise `LookupError` if it does not exist."""
        if not self.has(table):
            raise LookupError(f"Table {self.qualified(table)} has not been published")
        return self.qualified(table)

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, so that writes from any session or stream are visible."""
        name = self.find(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create the table, or overwrite its data and schema."""
        rows.write.saveAsTable(
            self.qualified(table),
            format=self.table_format,
            mode="overwrite",
            partitionBy=partition_by,
            path=self.folder(table),
            overwriteSchema=True,
            partitionOverwriteMode="static",
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, *entry) for entry in tables.items()]
        )

    def publish(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back from the catalog."""
        self.replace(table, rows)
        return self.read(table)

    def clear(self, table: str) -> None:
        """Truncate an unpartitioned table."""
        self.replace(table, empty_like(self.read(table)))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if it does not exist."""
        if self.has(table):
            self._write_into(table, rows.to(self.read(table).schema), "append")
        else:
            self.replace(table, rows)

    def partitions(self, table: str) -> list[str]:
        """List the values of a table's single partition column; empty if the table is missing."""
        if not self.has(table):
            return []
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)}"
        ).collect()
        return [row[0].partition("=")[2] for row in partition_rows]

    def write_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str,
        values: Sequence[str],
        mode: str,
    ) -> None:
        """Write the partitions present in `rows`, using mode 'append' or 'overwrite'.

        `values` must include every partition value in `rows`. Only new partitions are registered,
        which avoids listing the table's directories.
        """
        if self.has(table) and (
            missing := sorted(set(values) - set(self.partitions(table)))
        ):
            specs = " ".join(f"PARTITION ({partition_by} = ?)" for _ in missing)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {specs}",
                missing,
            )
        self._write_into(table, rows, mode, partition_by)

    def clear_partition(self, table: str, partition_by: str, value: str) -> None:
        """Truncate a single partition."""
        partition = f"{self.find(table)} PARTITION ({partition_by} = :value)"
        empty_df = empty_like(self.read(table).drop(partition_by))
        insert_sql = f"INSERT OVERWRITE {partition} SELECT * FROM {{nothing}}"
        self.spark.sql(insert_sql, {"value": value}, nothing=empty_df)

    def drop_partition(self, table: str, partition_by: str, value: str) -> None:
        """Drop a partition and its data. Dropping only the catalog entry would leave the data."""
        self.clear_partition(table, partition_by, value)
        ddl = f"ALTER TABLE {self.find(table)} DROP PARTITION ({partition_by} = :value)"
        self.spark.sql(ddl, {"value": value})

    def _write_into(
        self, table: str, rows: DataFrame, mode: str, partition_by: str | None = None
    ) -> None:
        options = {
            "partitionOverwriteMode": "dynamic",
            # With the default attempt id, leftover files from a killed job would also be committed.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        rows.write.save(
            self.folder(table), self.table_format, mode, partition_by, **options
        )


def run_concurrently(spark: SparkSession, writes: Iterable[Callable[[], None]]) -> None:
    """Run independent writes concurrently, so that small ones do not leave the cluster idle.

    Waits for all writes to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()
