"""Column profiling for inspecting input data before a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    length,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from creaseline.functions.measures import total, sum_if
from creaseline.functions.parsing import PLACEHOLDERS
from creaseline.operators.relational import aggregate, alias_columns


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return null, placeholder and exact distinct counts, skew and max string length per column.

    All metrics are derived from (column, value) frequencies computed in a single scan.
    """
    string_values = array(*[col(name).cast("string") for name in df.columns])
    frequencies = aggregate(
        df.select(posexplode(string_values).alias("position", "value")),
        ["position", "value"],
        rows=count("*"),
    )
    # Add one row per column so that an empty table still gets a profile.
    column_positions = df.sparkSession.range(len(df.columns), numPartitions=1)
    column_positions = column_positions.select(col("id").cast("int").alias("position"))

    value = col("value")
    is_string = get(lit([dtype == "string" for _, dtype in df.dtypes]), "position")
    measures = {
        "row_count": total("rows"),
        "null_count": sum_if(value.isNull(), "rows"),
        "placeholder_count": sum_if(value.isin(*PLACEHOLDERS), "rows"),
        "distinct_count": count(value),
        "top_count": zeroifnull(F.max(when(value.isNotNull(), col("rows")))),
        "max_length": F.max(when(is_string, length(value))),
    }
    padded = frequencies.unionByName(column_positions, allowMissingColumns=True)
    labels = {
        "table_name": lit(table_name),
        "column_name": get(lit(df.columns), "position"),
    }
    return aggregate(padded, ["position"], **measures).select(
        *alias_columns(labels), *measures
    )
