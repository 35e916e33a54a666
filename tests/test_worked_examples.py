"""Test queries on small datasets against hand-calculated results."""

from datetime import date

import pytest

from creaseline.registry import discover_queries
from tests.support.compare import assert_rows
from tests.support.rows import (
    START_OF_PLAY,
    ball,
    match,
    make_message,
    out,
    write_tables,
)

QUERIES = discover_queries()
WIDE = {"extras": 1, "extras_type": "wides"}
NO_BALL = {"extras": 1, "extras_type": "noballs"}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, deliveries=(), matches=(), events=()):
        tables = {
            "bronze_deliveries": deliveries,
            "bronze_matches": matches,
            "match_feed": events,
        }
        return QUERIES[name](spark, write_tables(tmp_path, **tables))

    return run_query


def test_opening_players_sorts_null_over_or_ball_last(run):
    deliveries = [
        ball(None, 1, batter="x"),
        ball(1, None, batter="y"),
        ball(2, 1),
        ball(2, 2, batter="z"),
    ]
    openers_df = run(
        "opening_players", [*deliveries, ball(None, 1, inning=2, batter="alone")]
    )
    assert_rows(openers_df, "inning batter", [(1, "a1"), (2, "alone")])


def test_toss_is_not_flagged_as_wasted_without_recorded_winner(run):
    winners = ["A", "B", None, "NA", ""]
    matches = [match(n, winner=winner) for n, winner in enumerate(winners)]
    matches += [match(5, winner=None, result="no result"), match(6, toss_winner="NA")]
    expected = enumerate([False, True, None, None, None, False, None])
    assert_rows(run("wasted_tosses", matches=matches), "id toss_wasted", expected)


def test_fielder_count_excludes_placeholders(run):
    deliveries = [
        ball(**out("a1", "caught", fielder)) for fielder in ("b2", "NA", "", None)
    ]
    assert_rows(run("fielders_named", deliveries), "balls with_fielder", [(4, 1)])


def test_over_progression(run):
    first_innings = [
        ball(1, 1, 4),
        ball(1, 1, 4),
        ball(1, 1, 2),
        ball(3, 1, 6),
        ball(None, 1, 6),
    ]
    second_innings = [ball(1, 1, inning=2, **WIDE), ball(2, 1, 1, inning=2, **out())]
    assert_rows(
        run("over_progression", first_innings + second_innings),
        "inning over runs wickets score wickets_down legal_balls run_rate runs_ahead",
        [
            (1, 1, 6, 0, 6, 0, 2, 18.0, None),
            (1, 3, 6, 0, 12, 0, 3, 24.0, None),
            (2, 1, 1, 0, 1, 0, 0, None, -5),
            (2, 2, 1, 1, 2, 1, 1, 12.0, -4),
        ],
    )


def test_fall_of_wickets(run):
    deliveries = [
        ball(1, 1, 4),
        ball(1, 1, 4),
        ball(1, 2, **out("z")),
        ball(1, 2, 1, **out("m")),
    ]
    deliveries += [
        ball(1, 3, **WIDE),
        ball(2, 1, 2, **out(None)),
        ball(2, None, **out()),
        ball(2, 2, 6),
    ]
    assert_rows(
        run("fall_of_wickets", deliveries),
        "wicket_number over ball player_dismissed score stand_runs stand_balls",
        [(1, 1, 2, "m", 5, 5, 3), (2, 2, 1, None, 8, 3, 1)],
    )


def test_match_version_history(run):
    events = [make_message(1, "toss", match()), make_message(2, "fix", match(), 5)]
    events += [
        make_message(4, "delete", {"id": 1}, 90),
        make_message(3, "fix", match(umpire1=""), 90),
    ]
    start_ts = int(START_OF_PLAY.timestamp())
    offset_exprs = [
        f"unix_seconds({column}) - {start_ts}" for column in ("valid_from", "valid_to")
    ]
    history_df = run("match_version_history", events=events * 2)
    assert_rows(
        history_df.selectExpr("version", "event_id", "is_deleted", *offset_exprs).toDF(
            *"abcde"
        ),
        "a b c d e",
        [(1, 1, False, 0, 5400), (2, 3, False, 5400, 5400), (3, 4, True, 5400, None)],
    )


def test_result_reconciliation(run):
    scores = {1: (6, 4), 2: (1, 4), 3: (2, 2), 4: (6, 4), 5: (6, 4)}
    deliveries = [ball(runs=first, match_id=n) for n, (first, _) in scores.items()] * 2
    deliveries += [
        ball(runs=second, match_id=n, inning=2, **out())
        for n, (_, second) in scores.items()
    ]
    matches = [
        match(1, result_margin=" 2.0 "),
        match(2, result="wickets", result_margin="9 wkts"),
    ]
    matches += [
        match(3, result="tie", result_margin="NA", method="NA"),
        match(4, method="D/L"),
    ]
    assert_rows(
        run(
            "result_reconciliation",
            deliveries,
            [*matches, match(5), match(5, city="Other")],
        ),
        "match_id first_runs derived_result derived_margin recorded_margin agrees",
        [
            (1, 6, "runs", 2, 2.0, True),
            (2, 1, "wickets", 9, None, False),
            (3, 2, "tie", None, None, True),
        ],
    )


def test_top_bowlers_by_season(run):
    runs_conceded = [0, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9]
    deliveries = [
        ball(runs=runs, bowler=f"b{n}", **out()) for n, runs in enumerate(runs_conceded)
    ]
    deliveries += [
        ball(runs=20, bowler="doubled", match_id=2, **out()),
        ball(match_id=3, bowler="orphan"),
    ]
    top_bowlers_df = run(
        "top_bowlers_by_season", deliveries, [match(1), match(2), match(2)]
    )
    assert_rows(
        top_bowlers_df.filter("position NOT BETWEEN 3 AND 9"),
        "bowler position wickets economy_rate",
        [
            ("doubled", 1, 2, 120.0),
            ("b0", 2, 1, 0.0),
            ("b8", 10, 1, 48.0),
            ("b9", 10, 1, 48.0),
        ],
    )


def test_best_partnerships(run):
    deliveries = [
        ball(runs=30, **NO_BALL),
        ball(runs=20, batter="a2", non_striker="a1"),
    ]
    deliveries += [
        ball(runs=4, match_id=None),
        ball(runs=99, non_striker="a1"),
        ball(runs=99, non_striker=None),
    ]
    deliveries += [
        ball(runs=runs, non_striker=f"p{n}")
        for n, runs in enumerate([9, 8, 7, 6, 6, 5])
    ]
    assert_rows(
        run("best_partnerships", deliveries).filter("position NOT BETWEEN 2 AND 4"),
        "player_a player_b position stands runs best_stand fifty_stands",
        [
            ("a1", "a2", 1, 2, 54, 50, 1),
            ("a1", "p3", 5, 1, 6, 6, 0),
            ("a1", "p4", 5, 1, 6, 6, 0),
        ],
    )


def test_fastest_fifties(run):
    deliveries = [
        ball(1, 1, 30),
        ball(1, 1, 30),
        ball(1, 2, **WIDE),
        ball(1, 3, 20),
        ball(2, 1, 50),
    ]
    deliveries += [
        ball(1, 1, 25, batter="x"),
        ball(1, 1, 26, batter="x"),
        ball(3, 1, 49, batter="y"),
    ]
    deliveries += [ball(4, number, 17, batter="z") for number in (1, 2, 3)]
    assert_rows(
        run("fastest_fifties", deliveries),
        "batter milestone over ball balls_taken position",
        [
            ("a1", 50, 1, 3, 2, 1),
            ("x", 50, 1, 1, 2, 1),
            ("z", 50, 4, 3, 3, 3),
            ("a1", 100, 2, 1, 3, 1),
        ],
    )


def test_head_to_head(run):
    matches = [
        match(1),
        match(1),
        match(2, team1="B", team2="A", winner="B", date="2019-01-02"),
    ]
    matches += [
        match(3, winner="a", date="NA"),
        match(4),
        match(4, winner="B"),
        match(None),
        match(5, team2="A"),
    ]
    assert_rows(
        run("head_to_head", matches=matches),
        "team_a team_b played wins_a wins_b undecided first_date last_date",
        [("A", "B", 3, 1, 1, 1, date(2019, 1, 2), date(2020, 5, 1))],
    )


def test_team_phase_profile(run):
    deliveries = [
        ball(0, 1, 1),
        ball(6, 1, 2),
        ball(7, None, 4),
        ball(None, 1, 6, bowling_team=None),
    ]
    assert_rows(
        run("team_phase_profile", deliveries, [match()]),
        "team powerplay_scored middle_scored death_scored powerplay_conceded death_conceded",
        [("A", 9.0, None, 36.0, None, None), ("B", None, None, None, 9.0, None)],
    )


def test_scoring_subtotals(run):
    deliveries = [ball(1, 1, 1), ball(16, 1, 3, **out()), ball(7, 1, 2, match_id=None)]
    assert_rows(
        run("scoring_subtotals", deliveries, [match(), match()]),
        "level season venue phase matches balls runs wickets run_rate",
        [
            ("phase", "2020", "Ground", "Powerplay", 1, 2, 2, 0, 6.0),
            ("phase", "2020", "Ground", "Death", 1, 2, 6, 2, 18.0),
            ("phase", None, None, "Middle", 0, 1, 2, 0, 12.0),
            ("venue", "2020", "Ground", None, 1, 4, 8, 2, 12.0),
            ("venue", None, None, None, 0, 1, 2, 0, 12.0),
            ("season", "2020", None, None, 1, 4, 8, 2, 12.0),
            ("season", None, None, None, 0, 1, 2, 0, 12.0),
            ("all", None, None, None, 1, 5, 10, 2, 12.0),
        ],
    )


def test_venue_par_scores(run):
    totals = {"wickets": 100, "runs": 140, "tie": 200, "no result": 10}
    deliveries = [
        ball(runs=runs, match_id=n) for n, runs in enumerate(totals.values())
    ] * 2
    matches = [match(n, result=result) for n, result in enumerate(totals)]
    assert_rows(
        run(
            "venue_par_scores",
            [*deliveries, ball(runs=50, inning=2)],
            [*matches, match(9)],
        ),
        "matches lower_quartile median upper_quartile highest lowest_defended",
        [(3, 120.0, 140.0, 170.0, 200, 140)],
    )


def test_chase_success_by_target(run):
    chases = [
        ("140", "wickets"),
        (" 159.9 ", "tie"),
        ("160", "runs"),
        ("-5", "runs"),
        ("150", "no result"),
    ]
    matches = [
        match(n, target_runs=runs, result=result)
        for n, (runs, result) in enumerate(chases)
    ]
    assert_rows(
        run("chase_success_by_target", matches=matches * 2),
        "band_start chases won tied success_pct",
        [(140, 2, 1, 1, 50.0), (160, 1, 0, 0, 0.0)],
    )


def test_approx_leading_six_hitters(run):
    sixes = {"many": 2996, "just enough": 3, "one": 1, None: 50}
    deliveries = [
        ball(runs=6, batter=name) for name, count in sixes.items() for _ in range(count)
    ]
    assert_rows(
        run("approx_leading_six_hitters", [*deliveries, ball(runs=7)]),
        "batter sixes all_sixes",
        [("many", 2996, 3000), ("just enough", 3, 3000)],
    )


def test_match_coverage(run):
    matches = [
        match(1),
        match(2),
        match(2),
        match(3, umpire1="U"),
        match(3, umpire2="U"),
        match(4),
    ]
    deliveries = [ball(match_id=n) for n in (1, 1, 5, None)]
    assert_rows(
        run("match_coverage", deliveries, [*matches, match(None)]),
        "match_id match_rows match_versions ball_rows status",
        [
            (1, 1, 1, 2, "ok"),
            (2, 2, 1, 0, "repeated"),
            (3, 2, 2, 0, "conflicting"),
            (4, 1, 1, 0, "no_balls"),
            (5, 0, 0, 1, "no_match"),
        ],
    )


def test_over_completeness(run):
    lengths = {1: 6, 2: 7, 3: 5, 4: 6, 6: 2}
    deliveries = [
        ball(over, n) for over, length in lengths.items() for n in range(length + 1)
    ] * 2
    deliveries += [ball(1, 7, **WIDE), ball(4, 1, bowler="b2"), ball(5, 3, bowler=None)]
    assert_rows(
        run("over_completeness", deliveries),
        "over last_ball missing_balls legal_balls bowlers",
        [(2, 7, 0, 7, 1), (3, 5, 0, 5, 1), (4, 6, 0, 6, 2), (5, 3, 2, 1, 0)],
    )


def test_bronze_column_profile(run):
    cities = ["NA", "", "na", "é😀é", "é😀é", None]
    profile_df = run(
        "bronze_column_profile", matches=[match(city=city) for city in cities]
    )
    assert profile_df.count() == 37
    assert_rows(
        profile_df.filter("column_name IN ('city', 'id', 'method', 'batter')"),
        "column_name row_count null_count placeholder_count distinct_count top_count max_length",
        [
            ("city", 6, 1, 2, 4, 2, 3),
            ("id", 6, 0, 0, 1, 6, None),
            ("method", 6, 6, 0, 0, 0, None),
            ("batter", 0, 0, 0, 0, 0, None),
        ],
    )


def test_venue_name_variants(run):
    venues = ["st  john's", "St. John's, Town", "Ovál", "oval", "oval", "OVAL", None]
    assert_rows(
        run("venue_name_variants", matches=[match(venue=venue) for venue in venues]),
        "venue venue_key canonical_venue match_rows spellings",
        [
            ("st  john's", "st john's", "St. John's, Town", 1, 2),
            ("St. John's, Town", "st john's", "St. John's, Town", 1, 2),
            ("Ovál", "ovál", "Ovál", 1, 1),
            ("oval", "oval", "oval", 2, 2),
            ("OVAL", "oval", "oval", 1, 2),
        ],
    )


def test_gold_control_totals(run):
    deliveries = [ball(runs=4, **NO_BALL), ball(runs=2, match_id=9)]
    totals_df = run("gold_control_totals", deliveries, [match()] * 3)
    expected = [(14, 6, 8)] * 3 + [(17, 7, 10)] * 4 + [(3, 3, 0)] * 3 + [(6, 6, 0)]
    assert_rows(totals_df, "gold_total silver_total difference", expected)


def test_official_fielding_card(run):
    deliveries = [
        ball(1, 1, **out("a1", "caught", "k")),
    ] * 2 + [ball(1, 1, **out("a2", "run out", "k"))]
    deliveries += [
        ball(1, 2, **out("a1", "caught and bowled", "k")),
        ball(1, 3, **out("a1", "stumped", "NA")),
    ]
    deliveries += [
        ball(1, None, **out("a1", "stumped", "k")),
        ball(1, 4, dismissal_kind="stumped", fielder="k"),
    ]
    assert_rows(
        run("official_fielding_card", deliveries),
        "player catches stumpings run_outs dismissals",
        [("k", 1, 0, 1, 2), ("b1", 1, 0, 0, 1)],
    )
