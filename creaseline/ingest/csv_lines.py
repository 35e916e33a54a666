"""Parse and load CSV lines against a declared schema, one record per line.

Spark's CSV parser tolerates stray quotes and drops some control characters, so it would silently
load incorrect records. Each line is therefore validated and split with regular expressions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from creaseline.functions.labels import is_true
from creaseline.operators.relational import all_of, alias_columns, union_all
from creaseline.sources.catalog import Namespace, run_concurrently

LINE_KEY = ["line_id", "file_name", "line_no"]

# Possessive quantifiers never backtrack, so long malformed lines take linear time and no stack.
_TEXT_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_INTEGER_FIELD = r'(?:"(?:[+-]?\d++)?"|(?:[+-]?\d++)?)'


def _is_integer(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unescaped).otherwise(field)
    )


def _fields(schema: StructType) -> Column:
    """Split a line into string fields (null if empty), or return null on a schema mismatch."""
    line = col("line")
    line_pattern = ",".join(
        _INTEGER_FIELD if _is_integer(field) else _TEXT_FIELD for field in schema
    )
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_TEXT_FIELD}),"), 1
    )
    fields = when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))
    return when(line.rlike(rf"\A{line_pattern}\z"), transform(fields, _unquote))


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into typed fields with an `is_valid` flag, skipping blank lines and headers.

    A line is invalid if a quote is misplaced or unclosed, it has the wrong number of fields, or
    an integer field is malformed or out of range for its type. Empty fields are null.
    """
    records_df = lines.filter(~col("line").isin("", ",".join(schema.names)))
    # Use explode so the regexes run once per line. With a plain column, the optimiser would
    # inline them into every field reference in the downstream filters.
    split_df = records_df.select("*", explode(array(_fields(schema))).alias("_fields"))
    raw_cols = {name: get("_fields", index) for index, name in enumerate(schema.names)}
    typed_cols = {
        field.name: raw_cols[field.name].try_cast(field.dataType) for field in schema
    }
    range_checks = [
        raw_cols[field.name].isNull() | typed_cols[field.name].isNotNull()
        for field in schema
        if _is_integer(field)
    ]
    is_valid = is_true(all_of([col("_fields").isNotNull(), *range_checks]))
    return split_df.select(
        *lines.columns, *alias_columns({"is_valid": is_valid, **typed_cols})
    )


def load_lines(
    lines: DataFrame, schema: StructType, target: Namespace, table: str
) -> DataFrame:
    """Append new valid records to `table` and new invalid lines to `<table>_rejected`.

    Lines already in a table are skipped, so the load is idempotent, even after a failure between
    the two writes. Returns every line stored so far with its `status` and fields.
    """
    parsed_df = parse_lines(lines, schema)
    rejected_table = f"{table}_rejected"
    incoming_by_table = {
        table: parsed_df.filter("is_valid").select(*LINE_KEY, *schema.names),
        rejected_table: parsed_df.filter("NOT is_valid").select(*LINE_KEY, "line"),
    }

    def append_new_rows(table_name: str, df: DataFrame) -> None:
        if target.has(table_name):
            df = df.join(target.read(table_name), LINE_KEY, "left_anti")
        target.append(table_name, df)

    run_concurrently(
        target.spark,
        [partial(append_new_rows, *item) for item in incoming_by_table.items()],
    )
    status_df = union_all(
        target.read(table_name).withColumn("status", lit(status))
        for table_name, status in [(table, "loaded"), (rejected_table, "rejected")]
    )
    return status_df.select("line_id", "status", *schema.names)
