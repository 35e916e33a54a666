"""Shared helpers for the gold tables built from deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from creaseline.operators.relational import aggregate, alias_columns

INNINGS_COLUMNS = ("match_id", "season", "inning")


def boundary_counts() -> dict[str, Column]:
    """Return aggregate expressions that count fours and sixes in silver deliveries."""
    return {"fours": F.sum("is_four"), "sixes": F.sum("is_six")}


def _has_season_and_player(player: str) -> Column:
    return col("season").isNotNull() & col(player).isNotNull()


def season_totals(
    innings: DataFrame, player: str, team: str, **aggs: Column
) -> DataFrame:
    """Compute `matches` and `aggs` per season, player and team for `aggregate_across_teams`.

    Repartitions by season and player so the match count, totals and milestones share one shuffle.
    Rows with a null season or player are also partitioned by team to limit skew.
    """
    salted_df = innings.withColumn(
        "_apart", when(~_has_season_and_player(player), col(team))
    )
    partitioned_df = salted_df.repartition("season", player, "_apart")
    group_keys = ["season", player, team, "_apart"]
    return aggregate(
        partitioned_df, group_keys, matches=count_distinct("match_id"), **aggs
    )


def aggregate_across_teams(
    season_df: DataFrame, player: str, max_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Aggregate per-team milestones over each player's season and move those columns to the end.

    A player with two teams gets the same milestones on both rows. Rows with a null season or
    player get null milestones and are split by team to avoid one large window partition.
    """
    has_keys = _has_season_and_player(player)
    window = Window.partitionBy("season", player, "_apart")
    aggs = {max_col: F.max(max_col), **{name: F.sum(name) for name in count_cols}}
    milestone_cols = {
        name: when(has_keys, agg.over(window)) for name, agg in aggs.items()
    }
    per_team_cols = [
        name for name in season_df.columns if name not in {*milestone_cols, "_apart"}
    ]
    return season_df.select(*per_team_cols, *alias_columns(milestone_cols))
