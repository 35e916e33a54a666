"""Tests for the gold tables, using an innings and a season small enough to verify by hand."""

import pytest

from creaseline.gold.scoring import phase_stats, phase_tally
from creaseline.gold.tables import GOLD_TABLES
from creaseline.silver.cleaning import clean_deliveries, clean_matches
from tests.support.compare import assert_rows, collect_rows
from tests.support.rows import ball, balls, match, matches, out

SEASON = [
    match(1),
    match(2, toss_winner="B", toss_decision="field", winner=None, result="no result"),
    match(
        3, team1="B", team2="A", toss_winner="B", toss_decision="field", result="tie"
    ),
    match(4, winner="B", result=None),
]
INNINGS = [
    ball(0, 1, runs=4),
    ball(0, 2, extras=1, extras_type="wides"),
    ball(6, 1, runs=5, bowler="b2"),
    ball(7, 1, **out("a2", "run out", "b3")),
    ball(15, 1, runs=6, extras=1, extras_type="noballs", non_striker="a3", bowler="b2"),
    ball(16, 1, batter="a3", non_striker="a1", **out("a3")),
    ball(16, 2, extras=2, extras_type="legbyes", non_striker="a4"),
    ball(17, 1, non_striker="a4", bowler="b2", **out("a1", "caught", "b3")),
]


@pytest.fixture
def gold(spark):
    def build(table, ball_rows=INNINGS, match_rows=SEASON):
        deliveries = clean_deliveries(balls(spark, *ball_rows))
        return GOLD_TABLES[table].build(
            deliveries, clean_matches(matches(spark, *match_rows))
        )

    return build


def test_wides_count_as_balls_faced_and_fives_as_boundaries(gold):
    assert_rows(
        gold("batting_scorecard"),
        "batter runs_scored balls_faced fours sixes boundaries strike_rate is_duck",
        [("a1", 15, 7, 1, 1, 3, 214.29, 0), ("a3", 0, 1, 0, 0, 0, 0.0, 1)],
    )


@pytest.mark.parametrize("played", [INNINGS, INNINGS[::-1]])
def test_dismissal_columns_use_first_ball_regardless_of_row_order(gold, played):
    assert_rows(
        gold("batting_scorecard", played),
        "batter got_out dismissal_kind fielder dismissed_by",
        [("a1", 1, "not_out", "none", "b1"), ("a3", 1, "bowled", "none", "b1")],
    )


def test_all_runs_and_wickets_are_attributed_to_bowler(gold):
    assert_rows(
        gold("bowling_scorecard"),
        "bowler runs_conceded wickets dot_runs overs_bowled_raw overs_bowled "
        "economy_rate bowling_sr",
        [("b1", 7, 2, 4, 3, 0.8, 8.4, 2.5), ("b2", 12, 1, 5, 3, 0.5, 24.0, 3.0)],
    )


def test_partnerships_exclude_extras(gold):
    assert_rows(
        gold("partnership_stats"),
        "pair partnership_runs balls",
        [("a1_a2", 9, 4), ("a1_a3", 6, 2), ("a1_a4", 0, 2)],
    )


def test_pair_key_skips_null_names(gold):
    ball_rows = [
        ball(non_striker=None),
        ball(batter=None, non_striker=None),
        ball(non_striker="a1"),
    ]
    assert_rows(
        gold("partnership_stats", ball_rows), "pair", [("a1",), ("",), ("a1_a1",)]
    )


def test_phases_include_over_zero_and_null_overs(gold):
    assert_rows(
        gold("phase_stats", [*INNINGS, ball(None, 1)]),
        "phase runs balls run_rate",
        [("Powerplay", 10, 3, 20.0), ("Middle", 7, 2, 21.0), ("Death", 2, 4, 3.0)],
    )


def test_phase_boundaries_are_configurable_for_zero_based_overs(spark):
    tally = phase_tally(
        clean_deliveries(balls(spark, *INNINGS)), {"Powerplay": 5, "Middle": 14}
    )
    phases = phase_stats(tally.by(matches(spark, *SEASON), "season"))
    assert_rows(phases, "phase balls", [("Powerplay", 2), ("Middle", 2), ("Death", 4)])


def test_null_result_does_not_count_as_loss(gold):
    assert_rows(
        gold("team_season_stats"),
        "team matches_played wins losses no_results points win_pct",
        [("A", 4, 2, 0, 1, 5, 50.0), ("B", 4, 1, 2, 1, 3, 25.0)],
    )


def test_tie_without_winner_counts_as_loss_for_both_teams(gold):
    stats = gold("team_season_stats", match_rows=[match(winner=None, result="tie")])
    assert_rows(stats, "team losses", [("A", 1), ("B", 1)])


def test_toss_win_pct_denominator_includes_abandoned_matches(gold):
    assert_rows(
        gold("toss_analysis"),
        "toss_decision toss_count toss_win_match_pct",
        [("bat", 2, 50.0), ("field", 2, 0.0)],
    )


def test_winning_margin_column_depends_on_result_type(gold):
    assert_rows(
        gold("match_summary"),
        "match_id winning_margin_runs winning_margin_wickets",
        [(1, 10.0, None), (2, None, None), (3, None, None), (4, None, None)],
    )


def test_milestones_do_not_overlap(gold):
    runs_and_wickets = [(49, 2), (50, 3), (99, 4), (100, 5)]
    ball_rows = [
        ball(runs=runs, is_wicket=wickets, inning=wickets)
        for runs, wickets in runs_and_wickets
    ]
    assert_rows(gold("batter_season_stats", ball_rows), "fifties hundreds", [(2, 1)])
    assert_rows(
        gold("bowler_season_stats", ball_rows),
        "three_wicket_hauls five_wicket_hauls",
        [(2, 1)],
    )


def test_averages_without_a_wicket(gold):
    assert_rows(gold("batter_season_stats", [ball(runs=4)]), "batting_avg", [(4.0,)])
    assert_rows(gold("bowler_season_stats", [ball(runs=4)]), "bowling_avg", [(None,)])


def test_milestones_span_teams_and_exclude_null_seasons(gold):
    ball_rows = [
        ball(runs=60),
        ball(runs=7, batting_team="B"),
        ball(runs=70, match_id=404),
    ]
    assert_rows(
        gold("batter_season_stats", ball_rows),
        "season batting_team runs_scored highest_score fifties",
        [
            ("2020", "A", 60, 60, 1),
            ("2020", "B", 7, 60, 1),
            (None, "A", 70, None, None),
        ],
    )


def test_duplicate_match_doubles_totals_but_not_distinct_counts(gold):
    stats = gold("venue_stats", match_rows=[match(1), match(1)])
    assert_rows(stats, "matches_played total_runs avg_runs_per_match", [(1, 38, 38.0)])


def test_rates_preserve_evaluation_order_and_are_null_without_balls(gold):
    eighty_balls = [ball(1, number, runs=int(number <= 9)) for number in range(1, 81)]
    unnumbered_ball = ball(1, None, runs=1, bowler="b2")
    economy_rates = collect_rows(
        gold("bowling_scorecard", [*eighty_balls, unnumbered_ball]), "economy_rate"
    )
    assert set(economy_rates) == {(0.67,), (None,)}
