"""Streaming sinks with checkpoint-based recovery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creaseline.sources.catalog import Namespace
from creaseline.sources.ranged import PARTITION_ROWS, RangeTable


@dataclass(frozen=True)
class StreamTarget:
    """The output table of a stream, with its checkpoint stored in the same namespace.

    With a trigger `interval` such as '30 seconds', the stream runs until it is stopped. Without
    one, it processes all available data and terminates.
    """

    namespace: Namespace
    table: str
    interval: str | None = None
    partition_rows: int = PARTITION_ROWS

    def by_match(self, suffix: str = "") -> RangeTable:
        """Return the target table, or the auxiliary `<table><suffix>`, partitioned by match."""
        table_name = self.table + suffix
        return RangeTable(
            self.namespace, table_name, col("match_id"), self.partition_rows
        )

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append a streaming DataFrame to the table with exactly-once semantics."""
        return self._writer(df).toTable(
            self.namespace.qualified(self.table),
            format=self.namespace.table_format,
            path=self.namespace.folder(self.table),
        )

    def each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `write_batch` for each micro-batch in update mode; a restart may replay a batch."""
        return self._writer(df).outputMode("update").foreachBatch(write_batch).start()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        checkpoint_dir = self.namespace.folder(f"_checkpoints/{self.table}")
        writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)
