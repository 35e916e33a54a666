"""Run NumPy code in Spark tasks on Arrow batches whose size does not depend on the input."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]
ArrowData = pa.RecordBatch | pa.Table

SLICE_BYTES = 2 * 2**20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session already sets one.

    By default, the JVM and each Python worker buffer up to 64 MB per batch.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def numbers(batch: ArrowData, col_name: str) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array."""
    return batch[col_name].to_numpy(zero_copy_only=False)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array whose i-th row is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `slice_bytes` bytes of text. Oversized rows are never split."""
    for batch in batches:
        row_bytes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((row_bytes.cumsum() - row_bytes) // slice_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _make_table_builder(schema: str | StructType) -> Callable[[Columns], pa.Table]:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.Table.from_pydict(dict(columns), arrow_schema)


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Stream the slices of each partition through `work`, which may aggregate across slices."""
    build_table = _make_table_builder(schema)

    def process_partition(batches):
        for columns in work(iter_slices(batches, slice_bytes)):
            yield from build_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `work` to each slice of rows independently."""
    return map_partitions(df, lambda batches: map(work, batches), schema, slice_bytes)


def map_groups(
    groups: GroupedData, work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `work` to each group. The caller must choose keys that bound the group size."""
    build_table = _make_table_builder(schema)
    return groups.applyInArrow(lambda group: build_table(work(group)), schema)


def map_cogroups(
    left: GroupedData,
    right: GroupedData,
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply `work` to the left and right groups of each key. Either group may be empty."""
    build_table = _make_table_builder(schema)
    return left.cogroup(right).applyInArrow(
        lambda lhs, rhs: build_table(work(lhs, rhs)), schema
    )
