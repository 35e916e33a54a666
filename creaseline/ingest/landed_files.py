"""Read landed text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, xxhash64

from creaseline.operators.relational import aggregate, alias_columns
from creaseline.schemas import FILE_LINES
from creaseline.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line at `path` with its file name, line number and an ID hashed from both.

    Large files are read in multiple splits. Lines are numbered within each split and offset by a
    running total of the split sizes, so no file has to pass through a single task.
    """
    source_cols = {
        "file_name": "_metadata.file_path",
        "split": "_metadata.file_block_start",
        "counter": monotonically_increasing_id(),
        "line": "value",
    }
    # Materialize because monotonically_increasing_id is only consistent within a single scan.
    lines = materialize(spark.read.text(path).select(alias_columns(source_cols)))
    split_key = ["file_name", "split"]
    splits_df = aggregate(lines, split_key, size=count("*"), last=F.max("counter"))
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = splits_df.select(
        *split_key, (cumulative_lines - col("last")).alias("offset")
    )
    return (
        lines.join(offsets_df, split_key)
        .withColumn("line_no", (col("counter") + col("offset")).cast("int"))
        .withColumn("line_id", xxhash64("file_name", "line_no"))
        .select(FILE_LINES.names)
    )
