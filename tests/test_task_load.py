"""Test sort, shuffle and join row counts, and check that optimizations preserve results."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from creaseline.digests.queries import opening_players
from creaseline.gold.batting import batting_tally
from creaseline.gold.bowling import bowling_tally
from creaseline.gold.tables import GOLD_TABLES, build_gold_tables
from creaseline.operators import links
from creaseline.operators.blocked_window import BlockedWindow
from creaseline.quality import players
from creaseline.quality.consistency import find_suspect_overs
from creaseline.reports import cards
from creaseline.reports.innings import chase_progress
from creaseline.silver.cleaning import clean_deliveries, clean_matches
from creaseline.sources.scratch import materialize
from tests.support.compare import collect_rows
from tests.support.rows import ball, balls, match, matches, write_tables

CHASES = [
    ball(1 + n // 6, 1 + n % 6, 1, match_id=m, inning=2)
    for m in range(10)
    for n in range(120)
]


@pytest.fixture(scope="module")
def played(spark):
    return materialize(balls(spark, *CHASES).coalesce(1))


@pytest.fixture(scope="module")
def fixtures(spark):
    rows = [match(m, target_runs="121", target_overs="20") for m in range(10)]
    return materialize(matches(spark, *rows).coalesce(1))


def get_plan_children(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    if node.nodeName().endswith("QueryStage"):
        return [node.plan()]
    return [node.children().apply(n) for n in range(node.children().size())]


def steps(df, operator_name):
    """Execute a DataFrame and return the operators with this name in its final physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(get_plan_children(node))
    return [node for node in nodes if node.nodeName() == operator_name]


def get_operator_row_counts(df, operator_name):
    """Return the row count for each physical operator with this name."""

    def get_row_count(node):
        for metric in map(
            node.metrics().get, ("shuffleRecordsWritten", "numOutputRows")
        ):
            if metric.isDefined():
                return metric.get().value()
        return sum(map(get_row_count, get_plan_children(node)))

    return [get_row_count(node) for node in steps(df, operator_name)]


def spy_on_input_row_counts(monkeypatch, target_class, method_name):
    """Patch a method and return a list that records the input row count of each call."""
    row_counts = []
    original = getattr(target_class, method_name)

    def spy(self, df, *args, **kwargs):
        row_counts.append(df.count())
        return original(self, df, *args, **kwargs)

    monkeypatch.setattr(target_class, method_name, spy)
    return row_counts


def test_deliveries_are_sorted_without_derived_columns(played):
    innings_df = batting_tally(materialize(clean_deliveries(played))).rows
    assert min(node.output().size() for node in steps(innings_df, "Sort")) <= 11
    assert collect_rows(innings_df, "runs_scored", "fours", "got_out") == {
        (120, 0, 0): 10
    }


@pytest.mark.parametrize("name", ["batter_season_stats", "bowler_season_stats"])
def test_season_table_shuffles_innings_once(played, fixtures, name):
    table = GOLD_TABLES[name]
    innings_df = table.tally(clean_deliveries(played)).by(
        clean_matches(fixtures), "season"
    )
    seasons_df = table.derive(materialize(innings_df))
    assert get_operator_row_counts(seasons_df, "Exchange") == [10]
    assert collect_rows(seasons_df, "season", "matches") == {("2020", 10): 1}


def test_extra_shuffle_partitions_do_not_multiply_propagated_partial_sums(
    spark, monkeypatch
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 10 * cores)
    monkeypatch.setattr(links, "LINKS_PER_SHARD", 20)
    nodes = session.range(20 * cores).selectExpr("id", "id AS node", "1 AS shards")
    edges = nodes.selectExpr(
        "id AS source", "explode(sequence(0L, 9L)) AS target", "id AS weight"
    )
    sums = links.propagate(
        links.partition_edges(edges, nodes, nodes), nodes, lit(2), nodes
    )
    assert max(get_operator_row_counts(sums, "ShuffledHashJoin")) == 20 * cores
    assert links.partition_edges(edges, nodes, nodes).rdd.getNumPartitions() == cores
    assert collect_rows(sums.filter("id < 10"), "received") == {
        (2 * sum(range(20 * cores)),): 10
    }


def test_batting_order_uses_blocked_window_only_for_oversized_innings(
    spark, played, monkeypatch
):
    monkeypatch.setattr(cards, "CROWDED_INNINGS", 11, raising=False)
    skewed_rows = [
        ball(n, match_id=99, batter=f"p{n}", non_striker=None) for n in range(1, 16)
    ]
    window_row_counts = spy_on_input_row_counts(monkeypatch, BlockedWindow, "apply")
    card_df = cards.batting_cards(played.unionByName(balls(spark, *skewed_rows)))
    assert window_row_counts == [15]
    expected = {("a1", 1): 10, ("a2", 2): 10, **{(f"p{n}", n): 1 for n in range(1, 16)}}
    assert collect_rows(card_df, "player", "position") == expected


def test_openers_are_found_without_sorting_all_deliveries(spark, tmp_path):
    edge_cases = [
        ball(8, match_id=None, batter="second"),
        ball(7, match_id=None, batter="late"),
        ball(1, None, match_id=None, batter="unplaced"),
        ball(None, match_id=50, batter="alone"),
    ]
    openers_df = opening_players(
        spark, write_tables(tmp_path, bronze_deliveries=CHASES + edge_cases)
    )
    assert max(get_operator_row_counts(openers_df, "Sort")) == 64
    assert collect_rows(openers_df, "batter") == {
        ("a1",): 10,
        ("late",): 1,
        ("alone",): 1,
    }


def get_shared_aggregates(deliveries_df, matches_df):
    captured_dfs = []
    silver_dfs = (clean_deliveries(deliveries_df), clean_matches(matches_df))
    build_gold_tables(
        *silver_dfs, GOLD_TABLES, lambda df, _: captured_dfs.append(df) or df
    )
    return captured_dfs[0]


def test_materialized_aggregates_share_columns(played, fixtures):
    assert len(get_shared_aggregates(played, fixtures).columns) <= 20


def test_cooccurrences_are_computed_only_for_ambiguous_names(spark, played):
    ambiguous_df = spark.createDataFrame(
        [("a2", "a2"), ("B 9", "b 9")], "name string, key string"
    )
    catch_df = balls(spark, ball(bowler="B 9", fielder="F.G. Hill"))
    cooccurrences_df = players._find_cooccurrences(
        played.unionByName(catch_df), ambiguous_df
    )
    assert collect_rows(cooccurrences_df) == {("a2", "a1"): 1, ("b 9", "fg hill"): 1}


def test_distinct_overs_are_counted_without_shuffling_each_over(spark, played):
    innings_df = bowling_tally(clean_deliveries(played)).rows
    assert max(get_operator_row_counts(innings_df, "Exchange")) == 10
    rows = [ball(over) for over in (None, -64, -1, 0, 0, 63, 64, 2**31 - 1)]
    innings_df = bowling_tally(
        clean_deliveries(balls(spark, *rows, ball(None, bowler="b2")))
    ).rows
    assert collect_rows(innings_df, "balls_bowled", "overs_bowled_raw") == {
        (8, 6): 1,
        (1, 0): 1,
    }


def test_chase_progress_shuffles_and_sorts_deliveries_once(spark, played, fixtures):
    duplicates_df = balls(spark, CHASES[0], {**CHASES[1], "total_runs": 4})
    chase_df = chase_progress(played.unionByName(duplicates_df), fixtures)
    for operator_name in ("Exchange", "Sort"):
        assert 1200 <= sum(get_operator_row_counts(chase_df, operator_name)) < 1300
    assert collect_rows(chase_df.filter("over = 20 AND ball = 6"), "score") == {
        (120,): 9,
        (124,): 1,
    }


def test_complete_overs_shuffle_one_row_each_and_skip_reaggregation(spark, played):
    extra_rows = [
        {**CHASES[0], "bowler": "b2"},
        {**CHASES[6], "ball": 70, "extras_type": "wides"},
    ]
    suspect_df = find_suspect_overs(played.unionByName(balls(spark, *extra_rows)))
    assert max(get_operator_row_counts(suspect_df, "Exchange")) == 202
    assert collect_rows(suspect_df) == Counter(
        [(0, 2, 1, 6, 0, 6, 2), (0, 2, 2, 70, 63, 6, 1)]
    )


def test_joining_aggregates_to_matches_avoids_sort_merge_join(
    played, fixtures, without_broadcasts
):
    assert not steps(get_shared_aggregates(played, fixtures), "SortMergeJoin")


def test_career_summary_aggregates_by_season_before_sorting(played, fixtures):
    careers_df = players._summarise_careers(played, fixtures)
    assert max(get_operator_row_counts(careers_df, "Sort")) == 3
    assert collect_rows(careers_df, "matches", "mentions", "first_season") == {
        (10, 1200, "2020"): 3
    }
