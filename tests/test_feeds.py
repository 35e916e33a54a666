from datetime import timedelta

import pytest

from creaseline.feeds import queries
from creaseline.feeds.backfill import backfill_standings
from creaseline.feeds.batter_seasons import (
    update_batter_seasons,
)
from creaseline.feeds.past_standings import standings_at, standings_history
from creaseline.sources.catalog import Namespace
from tests.support.compare import (
    assert_rows,
    rows_written,
    get_file_mtimes,
)
from tests.support.rows import (
    START_OF_PLAY,
    ball,
    balls,
    make_raw_df,
    match,
    matches,
    make_message,
)


def test_single_message_does_not_rewrite_whole_season(spark, namespace):
    matches_df = matches(spark, *map(match, range(60)))
    deliveries_df = balls(
        spark, *[ball(match_id=n, batting_team=f"team {n}") for n in range(60)]
    )

    def update(*messages):
        feeds = make_raw_df(spark, "match_feed", []), make_raw_df(
            spark, "ball_feed", messages
        )
        return update_batter_seasons(
            namespace, matches_df, deliveries_df, *feeds, partition_rows=8
        )

    assert update().isEmpty()
    with rows_written(namespace.location) as row_counts:
        changes = update(
            make_message(1, "fix", ball(runs=4, match_id=7, batting_team="team 7"))
        )
    assert_rows(
        changes, "batting_team change old_runs new_runs", [("team 7", "update", 0, 4)]
    )
    assert (
        row_counts["batter_seasons"] <= 2 and row_counts["batter_seasons_by_match"] == 8
    )


def test_standings_history_adds_versions_only_on_change(spark):
    messages = [
        make_message(0, "fix", match(1), minute=0),
        make_message(1, "fix", match(1, venue="Elsewhere"), minute=5),
        make_message(3, "fix", match(1, winner="B"), minute=10),
        make_message(2, "delete", {"id": 1}, minute=10),
        make_message(4, "delete", {"id": 1}, minute=20),
        make_message(5, "toss", match(2, winner=None, result=None), minute=30),
    ]
    duplicate_matches = matches(spark, match(1), match(1))
    team_history = standings_history(
        duplicate_matches, make_raw_df(spark, "match_feed", messages)
    ).filter("team = 'A'")
    assert team_history.count() == 4
    expected = {-1: [(2, 4)], 9: [(1, 2)], 10: [(1, 0)], 20: [], 30: [(1, 0)]}
    for minute, rows in expected.items():
        as_of = START_OF_PLAY + timedelta(minutes=minute)
        assert_rows(standings_at(team_history, as_of), "matches_played points", rows)


def test_backfill_rewrites_only_affected_seasons(spark, namespace):
    matches_df = matches(
        spark, *[match(year, season=str(year)) for year in (2016, 2017, 2018)]
    )
    backfill_standings(namespace, matches_df, make_raw_df(spark, "match_feed", []))
    before = get_file_mtimes(namespace.folder("standings"))

    messages = [
        make_message(1, "delete", {"id": 2017}),
        make_message(2, "fix", match(2018, winner="B")),
    ]
    standings = backfill_standings(
        namespace, matches_df, make_raw_df(spark, "match_feed", messages)
    )
    assert_rows(
        standings.filter("wins = 1"),
        "season team rewritten",
        [("2016", "A", False), ("2020", "B", True)],
    )
    after = get_file_mtimes(namespace.folder("standings"))
    (unchanged_file,) = dict(before.items() & after.items())
    assert (
        spark.read.parquet(namespace.folder(f"standings/{unchanged_file}"))
        .first()
        .season
        == "2016"
    )
    assert len(after) == 2

    messages.append(make_message(3, "delete", {"id": 2018}))
    standings = backfill_standings(
        namespace, matches_df, make_raw_df(spark, "match_feed", messages)
    )
    assert_rows(standings, "season team", [("2016", "A"), ("2016", "B")])
