"""Readers for the raw tables, stored in one directory as `<name>.parquet` files or directories."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creaseline.schemas import RAW_TABLES
from creaseline.sources.files import get_size_bytes

# Process a backlog in micro-batches of about this size, so a restart reprocesses at most one.
BYTES_PER_BATCH = 128 * 2**30
# A ball takes about 5 bytes in Parquet, 30 in a shuffle and 250 in memory. Spark's default 128 MB
# of input or 64 MB of shuffle data per task would therefore expand to gigabytes to sort or group.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": 6 * 2**20,
    "spark.sql.files.openCostInBytes": 256 * 2**10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
BYTES_PER_SHUFFLE_PARTITION = 4 * 2**20

_SHUFFLE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def configure_partition_sizes(spark: SparkSession, ball_bytes: int) -> None:
    """Scale the partition count with the input size, preserving sizes set on the session."""
    for config_key, size in TASK_SIZES.items():
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(config_key, size)
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    required_partitions = ball_bytes // BYTES_PER_SHUFFLE_PARTITION
    if required_partitions > int(
        spark.conf.get(_SHUFFLE_PARTITIONS, default_partitions)
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, required_partitions)


@dataclass(frozen=True)
class RawTables:
    """Reads a directory's raw tables with their declared schemas and tuned partition sizes."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure_partition_sizes(
            self.spark, get_size_bytes(self.spark, self.path("bronze_deliveries"))
        )

    @property
    def matches(self) -> DataFrame:
        return self.read("bronze_matches")

    @property
    def deliveries(self) -> DataFrame:
        return self.read("bronze_deliveries")

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(RAW_TABLES[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(RAW_TABLES[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # A file stream treats a plain path as a directory. A glob also matches a single file.
        escaped_path = re.sub(r"([\\{}\[\]*?])", r"\\\1", self.path(table))
        return reader.parquet(escaped_path.removesuffix("parquet") + "{parquet}")
