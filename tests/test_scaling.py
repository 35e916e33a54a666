"""Test physical plans, skew handling and fallback paths for large inputs."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, randn, spark_partition_id, when

from creaseline.gold.tables import GOLD_TABLES, build_gold_tables
from creaseline.models.styles import find_similar_batters
from creaseline.operators import lookup, neighbours
from creaseline.operators.lookup import Lookup
from creaseline.reports import leaderboards
from creaseline.silver.cleaning import enrich_deliveries, build_silver_frames
from tests.support.compare import collect_rows


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_and_match_summary_do_not_shuffle(small, plan):
    silver = build_silver_frames(small)
    for df in (*silver, GOLD_TABLES["match_summary"].build(*silver)):
        assert not re.search("Exchange|Python", plan(df))


@pytest.mark.parametrize(
    "name", [name for name, table in GOLD_TABLES.items() if table.tally]
)
def test_deliveries_are_scanned_once_and_aggregated_before_shuffle(
    small, plan, without_broadcasts, name
):
    plan_text = plan(GOLD_TABLES[name].build(*build_silver_frames(small)))
    plan_above_scan, _ = plan_text.split("FileScan parquet [match_id")
    assert re.findall("Exchange|Aggregate", plan_above_scan)[-1] == "Aggregate"
    assert not re.search("Broadcast|Python|SinglePartition", plan_text)


def test_refresh_joins_matches_once(small, plan, without_broadcasts):
    shared_dfs = []
    build_gold_tables(
        *build_silver_frames(small),
        GOLD_TABLES,
        lambda df, _: shared_dfs.append(df) or df,
    )
    assert [plan(df).count("Join") for df in shared_dfs] == [1]


def test_leaderboard_prunes_columns_and_ranks_before_shuffle(small, plan):
    plan_text = plan(leaderboards.top_batters(small.deliveries, small.matches))
    assert re.search(
        r"FileScan parquet \[match_id\S*,ball\S*,batter\S*,batsman_runs#\d+\]",
        plan_text,
    )
    assert re.search("WindowGroupLimit.*Partial", plan_text)


def test_large_lookup_uses_salted_join_instead_of_broadcast(spark, plan, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = session.range(100).withColumn("note", lit("x" * 100))
    skewed_df = session.range(0, 8000, numPartitions=8).selectExpr("id DIV 8000 AS id")
    assert "BroadcastHashJoin" in plan(
        Lookup(lookup_df, ["id"]).join(skewed_df, "left")
    )

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    joined = Lookup(lookup_df, ["id"], salts=8).join(skewed_df, "left")
    assert "Broadcast" not in plan(joined)
    partition_sizes = collect_rows(joined, spark_partition_id(), "note")
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) <= 4000


def test_null_match_ids_do_not_cause_partition_skew(spark, small):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deliveries, matches = build_silver_frames(replace(small, spark=session))
    skewed_df = deliveries.withColumn(
        "match_id", when(col("over") == 1, col("match_id"))
    )
    partition_sizes = collect_rows(
        enrich_deliveries(skewed_df, matches), spark_partition_id()
    )
    assert (
        partition_sizes.total()
        >= deliveries.count()
        > 4 * max(partition_sizes.values())
    )


def test_neighbour_search_has_no_hot_join_keys(spark, monkeypatch):
    mean_std = {
        "dot_share": (0.4, 0.06),
        "four_share": (0.11, 0.02),
        "six_share": (0.05, 0.01),
    }
    shares = {
        name: F.abs(m + s * randn(n))
        for n, (name, (m, s)) in enumerate(mean_std.items())
    }
    profiles = spark.range(100_000).toDF("batter").withColumns(shares)
    profiles = profiles.withColumn(
        "run_share", expr("1 - dot_share - four_share - six_share")
    )
    original, join_sides = neighbours._cell_visits, []
    monkeypatch.setattr(
        neighbours,
        "_cell_visits",
        lambda *args: join_sides.extend(original(*args)) or join_sides,
    )
    assert find_similar_batters(profiles).count() == 500_000
    for df in join_sides:
        assert (
            df.groupBy(neighbours.PARTITION_KEY).count().agg(F.max("count")).first()[0]
            <= 1000
        )
