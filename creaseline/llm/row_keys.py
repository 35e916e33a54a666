"""Key salting that spreads heavily duplicated rows across tasks to avoid skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from creaseline.operators.blocked_window import BlockedWindow
from creaseline.operators.lookup import KeySet
from creaseline.sources.scratch import materialize

MAX_ROWS_PER_KEY = 16


def salt_hot_keys(
    df: DataFrame, *partition_columns: str, id_column: str = "doc_id"
) -> DataFrame:
    """Salt `key`, a hash of each row's id and content, so that no key is shared by many rows.

    For any id (including null) with more than `MAX_ROWS_PER_KEY` rows, rows are numbered within
    each combination of `key` and `partition_columns`, and the row number is hashed into the key.
    Row numbers are consecutive, so the resulting keys do not depend on the input partitioning.
    """
    hot_ids = df.groupBy(id_column).count().filter(col("count") > MAX_ROWS_PER_KEY)
    if hot_ids.isEmpty():
        return df
    # Unlike the id, its hash is never null.
    id_hash = xxhash64(id_column)
    hot_id_set = KeySet(hot_ids, id_hash)
    hot_rows = materialize(
        hot_id_set.only(df, id_hash).withColumn("_task", spark_partition_id())
    )
    window = BlockedWindow(["key", *partition_columns], ["_task"], col("_task"))
    numbered = window.apply(hot_rows, _copy=window.row_number())
    salted = numbered.withColumn("key", xxhash64("key", "_copy")).select(df.columns)
    return hot_id_set.without(df, id_hash).union(salted)
