"""Row count, schema and reconciliation checks on published tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from creaseline.functions.measures import total
from creaseline.gold.tables import GOLD_TABLES
from creaseline.operators.relational import (
    aggregate,
    explode_roles,
    alias_columns,
    sum_columns,
    union_all,
)
from creaseline.schemas import SILVER_DELIVERIES, SILVER_MATCHES
from creaseline.sources.catalog import Namespace
from creaseline.sources.ranged import RANGE_COLUMN
from creaseline.sources.scratch import materialize

# Gold table -> (gold expression, silver table, silver expression). The two sums should match.
CONTROL_TOTALS = {
    "match_summary": ("1", "matches", "1"),
    "batting_scorecard": ("runs_scored", "deliveries", "batsman_runs"),
    "bowling_scorecard": ("runs_conceded", "deliveries", "total_runs"),
    "team_season_stats": ("matches_played", "matches", "2"),
    "batter_season_stats": ("runs_scored", "deliveries", "batsman_runs"),
    "bowler_season_stats": ("runs_conceded", "deliveries", "total_runs"),
    "partnership_stats": ("partnership_runs", "deliveries", "batsman_runs"),
    "venue_stats": ("total_runs", "deliveries", "total_runs"),
    "toss_analysis": ("toss_count", "matches", "1"),
    "toss_venue_analysis": ("count", "matches", "1"),
    "phase_stats": ("runs", "deliveries", "total_runs"),
}
# Digests do not compress. At 128 bits, the odds of a collision in a trillion rows are 1 in 10 ** 14.
_DIGEST_BYTES = 16


def audit_tables(namespace: Namespace, tables: Iterable[str]) -> DataFrame:
    """Read each table from the catalog and return its `row_count` and `column_count`."""

    def count_rows_and_columns(table: str) -> DataFrame:
        table_df = namespace.read(table)
        column_count = lit(len(table_df.columns))
        return aggregate(
            table_df,
            [],
            table_name=lit(table),
            row_count=count("*"),
            column_count=column_count,
        )

    return union_all(map(count_rows_and_columns, tables))


def _expected_columns(
    spark: SparkSession,
) -> dict[tuple[str, str], list[tuple[str, str]]]:
    """Return the column names and types a refresh would write, keyed by layer and table."""
    deliveries, matches = (
        spark.createDataFrame([], s) for s in (SILVER_DELIVERIES, SILVER_MATCHES)
    )
    gold_dfs = {
        ("gold", name): table.build(deliveries, matches)
        for name, table in GOLD_TABLES.items()
    }
    dfs = {
        ("silver", "matches"): matches,
        ("silver", "deliveries"): deliveries,
        **gold_dfs,
    }
    return {table_key: sorted(df.dtypes) for table_key, df in dfs.items()}


def audit_layers(silver: Namespace, gold: Namespace) -> DataFrame:
    """Report each expected table's `status`, `row_count` and `column_count`. Read-only.

    The status is the first that applies: 'missing', 'wrong_columns' (compared by name and type,
    ignoring order), 'empty' or 'ok'.
    """
    layers = {"silver": silver, "gold": gold}

    def audit_table(
        layer: str, table: str, expected_dtypes: list[tuple[str, str]]
    ) -> DataFrame:
        audit_cols = {
            "layer": lit(layer),
            "table_name": lit(table),
            "status": lit("missing"),
        }
        if not layers[layer].has(table):
            audit_cols["row_count"], audit_cols["column_count"] = map(
                lit(None).cast, ["long", "int"]
            )
            return gold.spark.range(1, numPartitions=1).select(
                alias_columns(audit_cols)
            )
        table_df = layers[layer].read(table).drop(RANGE_COLUMN)
        row_count_status = when(count("*") == 0, "empty").otherwise("ok")
        audit_cols["status"] = (
            row_count_status
            if sorted(table_df.dtypes) == expected_dtypes
            else lit("wrong_columns")
        )
        column_count = lit(len(table_df.columns))
        return aggregate(
            table_df, [], **audit_cols, row_count=count("*"), column_count=column_count
        )

    expected_schemas = _expected_columns(gold.spark)
    return union_all(
        audit_table(*table_key, dtypes)
        for table_key, dtypes in expected_schemas.items()
    )


def _control_total_expr(table: str) -> Column:
    return expr(CONTROL_TOTALS[table][0]).cast("long")


def compute_table_metrics(layer: str, table: str, df: DataFrame) -> DataFrame:
    """Return one row of `layer`, `table_name`, `row_count` and `gold_total` (null unless gold)."""
    labels = {"layer": lit(layer), "table_name": lit(table)}
    control_total = (
        total(_control_total_expr(table)) if layer == "gold" else lit(None).cast("long")
    )
    return aggregate(df, [], **labels, row_count=count("*"), gold_total=control_total)


class GoldSnapshot:
    """A point-in-time snapshot of the gold tables' row digests, used to detect later changes."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._rows = materialize(self._digests(tables, "old_rows").drop("gold_total"))

    def compared_with(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return each table's old, new, removed and added row counts, and its new `gold_total`."""
        table_names_df = self._rows.sparkSession.tvf.explode(lit(list(tables))).toDF(
            "table_name"
        )
        combined_df = union_all(
            [self._rows, self._digests(tables, "new_rows"), table_names_df]
        )
        totals = {name: total(name) for name in ("old_rows", "new_rows", "gold_total")}
        row_delta = col("new_rows") - col("old_rows")
        return aggregate(
            aggregate(combined_df, ["table_name", "digest"], **totals).withColumn(
                "growth", row_delta
            ),
            ["table_name"],
            **sum_columns("old_rows", "new_rows"),
            rows_removed=F.sum(greatest(-col("growth"), lit(0))),
            rows_added=F.sum(greatest("growth", lit(0))),
            **sum_columns("gold_total"),
        )

    @staticmethod
    def _digests(tables: Mapping[str, DataFrame], count_col: str) -> DataFrame:
        digest = substring(unhex(sha2(to_json(struct("*")), 256)), 1, _DIGEST_BYTES)
        return union_all(
            df.select(
                lit(name).alias("table_name"),
                *alias_columns(
                    {
                        "digest": digest,
                        count_col: lit(1),
                        "gold_total": _control_total_expr(name),
                    }
                ),
            )
            for name, df in tables.items()
        )


def reconcile_control_totals(silver: Namespace, gold: Namespace) -> DataFrame:
    """Reconcile each gold table's control total with silver to detect lost or duplicated rows.

    A duplicate match id fans out its deliveries and shows up as a positive `difference`.
    """

    def compute_silver_totals(silver_table: str) -> DataFrame:
        expected_totals = {
            table: total(expr(silver_expr))
            for table, (_, source_table, silver_expr) in CONTROL_TOTALS.items()
            if source_table == silver_table
        }
        projections = [
            {"table_name": lit(table), "silver_total": table}
            for table in expected_totals
        ]
        return aggregate(silver.read(silver_table), [], **expected_totals).select(
            explode_roles(*projections)
        )

    gold_metrics = [
        compute_table_metrics("gold", table, gold.read(table))
        for table in CONTROL_TOTALS
    ]
    totals_df = aggregate(
        union_all(
            [
                *gold_metrics,
                compute_silver_totals("matches"),
                compute_silver_totals("deliveries"),
            ]
        ),
        ["table_name"],
        gold_total=F.max("gold_total"),
        silver_total=F.max("silver_total"),
    )
    return totals_df.withColumn("difference", col("gold_total") - col("silver_total"))
