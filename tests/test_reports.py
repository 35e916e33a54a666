"""Test the scoring reports on inputs small enough to verify by hand."""

from datetime import date

from creaseline.reports import cards, innings, leaderboards, teams
from tests.support.compare import assert_rows
from tests.support.rows import ball, balls, match, matches, out


def test_hat_trick_spans_overs_but_is_broken_by_a_wide(spark):
    across_overs = [ball(1, 5, **out()), ball(1, 6, **out()), ball(3, 1, **out())]
    interrupted = [ball(2, number, bowler="b2", **out()) for number in (1, 2, 4)]
    wide = ball(2, 3, extras=1, extras_type="wides", bowler="b2")
    run_out = ball(3, 2, **out(kind="run out"))
    assert_rows(
        innings.hat_tricks(
            balls(spark, *across_overs * 2, *interrupted, wide, run_out)
        ),
        "bowler start_over start_ball end_over end_ball wickets",
        [("b1", 1, 5, 3, 1, 3)],
    )


def test_maiden_over_allows_byes_but_not_wides(spark):
    maiden = [ball(1, n) for n in range(1, 6)] + [
        ball(1, 6, extras=4, extras_type="byes")
    ]
    with_wide = [ball(3, n) for n in range(1, 7)] + [
        ball(3, 7, extras=1, extras_type="wides")
    ]
    figures = cards.bowling_figures(
        balls(spark, *maiden, *with_wide, ball(5, 1, **out()))
    )
    assert_rows(figures, "overs maidens runs_conceded wickets", [("2.1", 1, 1, 1)])


def test_batting_card_includes_batter_run_out_without_facing(spark):
    rows = [
        ball(1, 1, runs=1, **out("a2", "run out")),
        ball(1, 2, non_striker="a0", **out()),
    ]
    assert_rows(
        cards.batting_cards(balls(spark, *rows)),
        "position player balls_faced how_out dismissed_by",
        [
            (1, "a1", 2, "bowled", "b1"),
            (2, "a2", 0, "run out", None),
            (3, "a0", 0, "not_out", None),
        ],
    )


def test_batting_order_handles_extreme_over_and_ball_numbers(spark):
    low, high = -(2**31), 2**31 - 1
    ball_keys = [(low, low), (low, high), (0, -1), (high, low), (high, high)]
    rows = [
        ball(*key, batter=f"{9 - n}", non_striker=None)
        for n, key in enumerate(ball_keys)
    ]
    card = cards.batting_cards(balls(spark, *rows))
    assert_rows(card, "position player", list(enumerate("98765", start=1)))


def test_bowling_spell_ends_when_bowler_misses_a_turn(spark):
    spells = innings.bowling_spells(
        balls(spark, *[ball(over) for over in (1, 3, 5, 8, 10)])
    )
    assert_rows(
        spells, "spell first_over last_over overs", [(1, 1, 5, 3), (2, 8, 10, 2)]
    )


def test_shortened_chase_counts_down_only_legal_balls(spark):
    chase = [
        ball(1, 1, extras=1, extras_type="wides", inning=2),
        ball(1, 2, runs=6, inning=2),
    ]
    shortened = matches(spark, match(target_runs=" 5.0 ", target_overs="1.2"))
    assert_rows(
        innings.chase_progress(balls(spark, *chase * 2), shortened),
        "ball runs_needed balls_left required_rate",
        [(1, 4, 8, 3.0), (2, 0, 7, 0.0)],
    )


def test_leaderboard_includes_ties_at_the_cutoff(spark):
    rows = [
        ball(runs=runs, batter=name)
        for name, runs in zip("wxyz", (6, 4, 4, 1), strict=True)
    ]
    top_two = leaderboards.top_batters(
        balls(spark, *rows), matches(spark, match()), places=2
    )
    assert_rows(top_two, "batter position", [("w", 1), ("x", 2), ("y", 2)])


def test_net_run_rate_uses_full_overs_when_team_is_bowled_out(spark):
    all_out = ball(runs=20, inning=2, batting_team="B", bowling_team="A", is_wicket=10)
    table = teams.points_table(
        balls(spark, ball(runs=2), all_out), matches(spark, match())
    )
    assert_rows(table, "position team net_run_rate", [(1, "A", 11.0), (2, "B", -11.0)])


def test_win_streak_spans_months_and_abandoned_matches(spark):
    winners = ["A", None, "A", "B", "A", "A"]
    games = [
        match(
            month,
            date=f"2020-0{month}-01",
            winner=team,
            result="runs" if team else "no result",
        )
        for month, team in enumerate(winners, start=1)
    ]
    assert_rows(
        teams.win_streaks(matches(spark, *games)).filter("team = 'A'"),
        "longest_streak streak_start streak_end current_streak",
        [(2, date(2020, 1, 1), date(2020, 3, 1), 2)],
    )
