"""Tests for how many delivery rows the jobs shuffle, materialize and process per task."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from creaseline.models import impact
from creaseline.operators import lookup
from creaseline.quality import curation
from creaseline.reports import cards
from creaseline.silver import records
from creaseline.sources import raw
from creaseline.sources.scratch import materialize
from tests.support.compare import collect_rows
from tests.support.rows import ball, balls, make_raw_df, match, matches, make_message


@pytest.fixture(scope="module")
def played(spark):
    """Return ten matches of 120 deliveries each, plus a duplicate of the first delivery."""
    rows = [
        ball(1 + n // 6, 1 + n % 6, 1, match_id=m)
        for m in range(10)
        for n in range(120)
    ]
    return materialize(balls(spark, rows[0], *rows).coalesce(1))


@pytest.fixture
def rescored(spark, monkeypatch):
    """Return updates for every delivery in one match, exceeding the broadcast threshold."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    updates = [
        make_message(n, "update", ball(1 + n // 6, 1 + n % 6, 2, match_id=3))
        for n in range(120)
    ]
    return make_raw_df(spark, "ball_feed", updates)


def count_max_shuffle_rows(df):
    """Execute a DataFrame and return the row count of the largest shuffle in its final plan."""

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return visit(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_counts = [visit(children.apply(n)) for n in range(children.size())]
        return max([metric.get().value() if metric.isDefined() else 0, *child_counts])

    df.collect()
    return visit(df._jdf.queryExecution().executedPlan())


def test_partitions_scale_with_input_and_explicit_config_is_preserved(
    spark, large, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    monkeypatch.setattr(raw, "BYTES_PER_SHUFFLE_PARTITION", 100_000, raising=False)
    path = replace(large, spark=session).path("bronze_deliveries")
    scaled_df = session.read.parquet(*[path] * 10)
    assert scaled_df.rdd.getNumPartitions() >= 8
    plan = (
        scaled_df.groupBy("match_id")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert int(re.search(r"hashpartitioning\(\S+, (\d+)\)", plan)[1]) >= 40
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1m"


def test_bowling_figures_aggregate_by_over_before_shuffle(played):
    figures = cards.bowling_figures(played)
    assert 0 < count_max_shuffle_rows(figures) <= 210
    assert collect_rows(figures, "legal_balls", "runs_conceded") == {(120, 120): 10}


def test_ball_positions_do_not_materialize_deliveries(spark, played, monkeypatch):
    materialized_counts = []
    monkeypatch.setattr(
        impact, "materialize", lambda df: materialized_counts.append(df.count()) or df
    )
    positions = impact._build_ball_positions(played, matches(spark, match()))
    assert materialized_counts == [10]
    assert collect_rows(positions, "score", "final") == {
        (n + 1, 120): 10 for n in range(120)
    }


def test_batting_cards_aggregate_by_partnership_before_shuffle(played):
    batters = cards._aggregate_batter_innings(played)
    assert 0 < count_max_shuffle_rows(batters) <= 30
    assert collect_rows(batters, "player", "runs") == {("a1", 120): 10, ("a2", 0): 10}


def test_curation_materializes_only_compared_overs(
    spark, namespace, played, monkeypatch
):
    materialized_counts = []
    monkeypatch.setattr(
        curation, "materialize", lambda df: materialized_counts.append(df.count()) or df
    )
    assert (
        curation.publish_deliveries(played, matches(spark, match()), namespace).count()
        == 1200
    )
    assert materialized_counts == [6]
    assert collect_rows(namespace.read("bronze_deliveries_discarded"), "reason") == {
        ("repeat",): 1
    }


def test_innings_totals_aggregate_by_innings_before_shuffle(played):
    totals = records.aggregate_scoring(played, ["match_id", "inning"])
    assert 0 < count_max_shuffle_rows(totals) <= 20
    assert collect_rows(totals, "runs", "legal_balls") == {(120, 120): 10}
