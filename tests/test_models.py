"""Test ratings against brute-force references and forecasts against held-out matches."""

import math
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import avg, coalesce, col, expr, when

from creaseline.models import forecasts
from creaseline.models.circuits import player_circuits
from creaseline.models.expectancy import run_expectancy
from creaseline.models.impact import compute_win_probabilities, win_impact
from creaseline.models.linear import LinearModel
from creaseline.models.ratings import (
    compute_adjusted_ratings,
    compute_duel_ranks,
    compute_elo_ratings,
)
from creaseline.models.styles import (
    SHARE_RUN_RANGES,
    build_batter_profiles,
    find_similar_batters,
    cluster_batter_styles,
)
from creaseline.reports.innings import chase_progress
from creaseline.silver.records import get_decided_matches
from tests.support.compare import assert_rows
from tests.support.rows import ball, balls, match, matches, out


def error_ratio(scored, label, prediction):
    """Return the test MSE relative to a baseline that always predicts the training mean."""
    rows = scored.toPandas()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    baseline_mse = ((test[label] - train[label].mean()) ** 2).mean()
    return ((test[label] - test[prediction]) ** 2).mean() / baseline_mse


def test_elo_ratings_match_yearly_reference_loop(awkward):
    games = get_decided_matches(awkward.matches).collect()
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for year in sorted({game.date.year for game in games}):
        outcomes = defaultdict(list)
        for game in (game for game in games if game.date.year == year):
            for team, opponent in [(game.team1, game.team2), (game.team2, game.team1)]:
                win_prob = 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
                outcomes[team].append((game.winner == team, win_prob))
        for team, results in outcomes.items():
            new_rating = ratings[team] + 200 * fmean(
                won - win_prob for won, win_prob in results
            )
            wins = sum(won for won, _ in results)
            expected[team, year] = pytest.approx(
                (len(results), wins, ratings[team], new_rating)
            )
            ratings[team] = new_rating
    assert len({year for _, year in expected}) > 1
    assert {
        row[:2]: row[2:] for row in compute_elo_ratings(awkward.matches).collect()
    } == expected


def test_inactive_team_keeps_its_rating(spark):
    games = [
        match(1),
        match(2, date="2021-05-01", team2="C"),
        match(3, date="2022-05-01"),
    ]
    ratings = compute_elo_ratings(matches(spark, *games)).where("team = 'B'")
    assert_rows(ratings, "match_year rating_before", [(2020, 1500.0), (2022, 1400.0)])


def test_duel_ranks_count_boundaries_and_dismissals_as_wins(spark):
    duels = [
        ball(runs=4),
        ball(runs=6),
        ball(**out("a1")),
        ball(**out("a2")),
        ball(batter="a3"),
    ]
    ignored = [ball(runs=4, bowler=None), ball(runs=4, batter="b1")]
    ranks = compute_duel_ranks(balls(spark, *duels, *ignored), iterations=1).collect()
    base_score = (0.15 + 0.85 / 3) / 3
    assert {row.player: row[1:] for row in ranks} == {
        "a1": pytest.approx((2, 1, base_score + 0.85 / 3)),
        "b1": pytest.approx((1, 2, base_score + 0.85 / 3)),
        "a3": pytest.approx((0, 0, base_score)),
    }


def test_adjusted_ratings_match_dense_ridge_regression(awkward):
    rows = (
        awkward.deliveries.select("batter", "bowler", "batsman_runs")
        .dropna()
        .toPandas()
    )
    players = [
        (role, name) for role in ("batter", "bowler") for name in set(rows[role])
    ]
    design = np.array([rows[role] == name for role, name in players], dtype=float).T
    runs = rows.batsman_runs.to_numpy()
    effects = np.linalg.solve(
        design.T @ design + 120 * np.eye(len(players)), design.T @ (runs - runs.mean())
    )
    expected = {
        player: pytest.approx(
            (mask.sum(), 100 * runs[mask == 1].mean(), 100 * (runs.mean() + effect)),
            abs=1e-4,
        )
        for player, mask, effect in zip(players, design.T, effects, strict=True)
    }
    assert {
        row[:2]: row[2:]
        for row in compute_adjusted_ratings(awkward.deliveries).collect()
    } == expected


def test_circuits_link_players_despite_null_names(spark):
    deliveries = [
        ball(),
        ball(batter=None, non_striker="b1", bowler="c1"),
        ball(batter=None, non_striker=None, bowler="loner"),
        ball(batter=None, non_striker=None, bowler=None),
    ]
    connected = [(name, "a1", 4) for name in ("a1", "a2", "b1", "c1")]
    circuits = player_circuits(balls(spark, *deliveries))
    assert_rows(
        circuits, "player circuit circuit_size", [*connected, ("loner", "loner", 1)]
    )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_run_expectancy_matches_recursive_reference(request, tables):
    deliveries = request.getfixturevalue(tables).deliveries
    first_innings = deliveries.where("inning = 1 AND over BETWEEN 0 AND 20")
    over_totals = defaultdict(Counter)
    for row in set(first_innings.dropna(subset=["match_id", "ball"]).collect()):
        over_totals[row.match_id, row.over].update(
            runs=row.total_runs or 0, fell=row.is_wicket or 0
        )
    wickets_down = Counter()
    transitions = defaultdict(list)
    for (match_id, over), totals in sorted(over_totals.items()):
        transitions[over, wickets_down[match_id]].append(totals)
        wickets_down[match_id] += totals["fell"]

    @cache
    def state_value(over, wickets):
        samples = transitions.get((over, wickets), [])
        return fmean(
            [s["runs"] + state_value(over + 1, wickets + s["fell"]) for s in samples]
            or [0]
        )

    assert {row[:2]: row[2:] for row in run_expectancy(deliveries).collect()} == {
        state: pytest.approx(
            (len(samples), fmean(s["runs"] for s in samples), state_value(*state)),
            rel=1e-9,
        )
        for state, samples in transitions.items()
    }


def test_similar_batters_are_exact_nearest_neighbours(medium):
    profiles = build_batter_profiles(medium.deliveries)
    points = {row.batter: row[2:] for row in profiles.collect()}
    distances = defaultdict(list)
    for row in sorted(find_similar_batters(profiles).collect()):
        distances[row.batter].append(row.distance)
    assert distances == {
        name: pytest.approx(
            sorted(math.dist(point, other) for other in points.values())[1:6]
        )
        for name, point in points.items()
    }


@pytest.mark.parametrize("tables", ["medium", "large"])
def test_style_clusters_explain_at_least_half_the_variance(request, tables):
    rows = cluster_batter_styles(
        build_batter_profiles(request.getfixturevalue(tables).deliveries)
    ).toPandas()
    points = (
        rows[list(SHARE_RUN_RANGES)] / rows[list(SHARE_RUN_RANGES)].std()
    ).to_numpy()
    centroids = np.array(
        [points[rows.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == rows.cluster).mean() >= 0.95
    inertia = squared_distances[np.arange(len(rows)), rows.cluster].sum()
    assert inertia <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()


def test_batters_with_identical_profiles_share_a_cluster(spark):
    deliveries = [ball(runs=runs, batter=name) for name in "xyz" for runs in (0, 1, 5)]
    profiles = build_batter_profiles(
        balls(spark, *deliveries, ball(batter="novice")), least_balls=3
    )
    assert_rows(
        cluster_batter_styles(profiles), "balls dot_share cluster", [(3, 1 / 3, 0)] * 3
    )


def test_chase_forecasts_beat_baseline_using_end_of_over_state(namespace, medium):
    scored = forecasts.chase_win_probability(
        medium.deliveries, medium.matches, namespace
    )
    assert error_ratio(scored, "chase_won", "win_probability") <= 0.75

    columns = ["match_id", "over", "runs_needed", "balls_left", "wickets_down"]
    progress = (
        chase_progress(medium.deliveries, medium.matches)
        .orderBy("ball")
        .select(columns)
    )
    end_of_over_states = {row[:2]: row for row in progress.collect()}
    assert all(
        end_of_over_states[row[:2]] == row for row in scored.select(columns).collect()
    )


def test_held_out_labels_do_not_leak_into_chase_model(namespace, medium):
    def predict(matches_df):
        scored = forecasts.chase_win_probability(
            medium.deliveries, matches_df, namespace
        )
        return {
            (row.match_id, row.over): row.win_probability for row in scored.collect()
        }

    flipped_result = when(expr("date LIKE '2024%' AND result = 'runs'"), "wickets")
    relabelled = medium.matches.withColumn("result", coalesce(flipped_result, "result"))
    assert predict(relabelled) == pytest.approx(predict(medium.matches), abs=1e-12)


def test_first_innings_forecasts_beat_mean_baseline(namespace, medium):
    scored = forecasts.first_innings_forecast(
        medium.deliveries, medium.matches, namespace
    )
    assert math.sqrt(error_ratio(scored, "final_runs", "predicted_runs")) <= 0.85


def test_forecasts_are_robust_to_outlier_training_match(namespace, medium):
    # Inject an impossible target and run totals into one chase in the training set.
    outlier_id = (
        medium.matches.where("date LIKE '2016%' AND result = 'wickets'").first().id
    )
    target = when(col("id") == outlier_id, "999999999").otherwise(col("target_runs"))
    runs = when(expr(f"match_id = {outlier_id} AND over = 12"), 10**6)
    deliveries = medium.deliveries.withColumn(
        "total_runs", coalesce(runs, "total_runs")
    )
    inputs = deliveries, medium.matches.withColumn("target_runs", target), namespace

    chases = forecasts.chase_win_probability(*inputs)
    assert error_ratio(chases, "chase_won", "win_probability") <= 0.75
    totals = forecasts.first_innings_forecast(*inputs)
    assert math.sqrt(error_ratio(totals, "final_runs", "predicted_runs")) <= 0.85


def test_winner_forecasts_beat_chance_without_label_leakage(namespace, large):
    scored = forecasts.match_winner_forecast(large.matches, namespace).toPandas()
    test = scored[scored.split == "test"]
    assert ((test.team1_won - test.team1_probability) ** 2).mean() < 0.245

    game = test[test.team1_won == 1].iloc[0]
    flipped = coalesce(when(col("id") == int(game.match_id), col("team2")), "winner")
    rescored = forecasts.match_winner_forecast(
        large.matches.withColumn("winner", flipped), namespace
    )
    rescored_game = rescored.where(col("match_id") == int(game.match_id)).first()
    assert rescored_game.team1_won == 0
    assert rescored_game.team1_probability == pytest.approx(
        game.team1_probability, abs=1e-12
    )


@pytest.mark.parametrize(
    "dates", [["2024-05-01"], ["2020-05-01"], ["2020-05-01", "2020-05-01"]]
)
def test_degenerate_training_set_yields_valid_probabilities(spark, namespace, dates):
    games = [match(n, date=day, winner="AB"[n]) for n, day in enumerate(dates)]
    scored = forecasts.match_winner_forecast(
        matches(spark, *games), namespace
    ).collect()
    assert [0 <= row.team1_probability <= 1 for row in scored] == [True] * len(dates)


def test_forecasts_stay_finite_on_dirty_data(namespace, awkward):
    inputs = awkward.deliveries, awkward.matches, namespace
    for job in (
        forecasts.chase_win_probability,
        forecasts.first_innings_forecast,
        win_impact,
    ):
        values = [row[-1] for row in job(*inputs).collect()]
        assert values and all(map(math.isfinite, values))


def test_win_impact_is_zero_sum_and_rewards_sixes_and_wickets(namespace, medium):
    def rename_player(role, condition, name):
        return when(expr(condition), name).otherwise(col(role))

    overrides = {
        "batter": rename_player("batter", "batsman_runs = 6", "hitter"),
        "bowler": rename_player("bowler", "is_wicket = 1", "striker"),
    }
    impacts = win_impact(
        medium.deliveries.withColumns(overrides), medium.matches, namespace
    )
    rows = impacts.dropna(subset=["season"]).toPandas()
    assert not rows.duplicated(["season", "player"]).any()
    for _, season in rows.set_index("player").groupby("season"):
        assert season.total_impact.sum() == pytest.approx(0, abs=1e-9)
        assert season.balls_batted.sum() == season.balls_bowled.sum()
        assert season.batting_impact.idxmax() == "hitter"
        assert season.bowling_impact.idxmax() == "striker"


def test_win_probability_is_continuous_and_ends_at_result_on_dirty_data(
    spark, namespace, medium
):
    def make_innings(inning, scores):
        positions = [divmod(index, 6) for index in range(len(scores))]
        return [
            ball(o + 1, b + 1, runs, inning=inning)
            for (o, b), runs in zip(positions, scores)
        ]

    ball_rows = [
        *make_innings(1, [1, 2] * 60),
        *make_innings(2, [2, 1] * 60),
        *make_innings(3, [1] * 6),
    ]
    ball_rows += make_innings(4, [6, 1])
    match_rows = [
        match(target_runs="NA", target_overs=None, result="tie", venue=v) for v in "XY"
    ]
    deliveries = medium.deliveries.union(balls(spark, *ball_rows))
    win_probs = compute_win_probabilities(
        deliveries, medium.matches.union(matches(spark, *match_rows)), namespace
    )
    key_columns = ["match_id", "inning", "over", "ball"]
    delivery_keys = deliveries.select(key_columns).dropna().distinct()
    assert win_probs.dropna(subset=["before", "after"]).count() == delivery_keys.count()

    rows = win_probs.where("match_id = 1").orderBy(key_columns).collect()
    assert 0.3 < rows[0].before < 0.7
    assert rows[119].after == pytest.approx(1 - rows[120].before)
    assert rows[245].after == pytest.approx(1 - rows[246].before)
    assert (rows[239].after, rows[-1].after) == (0.5, 1.0)

    results = (
        get_decided_matches(medium.matches)
        .where("result <> 'tie'")
        .select("match_id", "result")
    )
    won = ((col("result") == "runs") == (col("inning") == 1)).cast("int")
    by_innings = win_probs.join(results, "match_id").groupBy("inning")
    brier_scores = dict(by_innings.agg(avg((won - col("after")) ** 2)).collect())
    assert brier_scores[2] < brier_scores[1] < 0.23


def test_huber_loss_downweights_outlier_label_without_dropping_it(spark, namespace):
    train_df = spark.range(-50, 50).selectExpr("id AS x", "2 * id + 7 AS y")
    model = LinearModel("line", "y", {"x": col("x")}, binary=False, huber=10.0)
    model.train(train_df.union(spark.sql("SELECT 0, 1000000000")), namespace)
    assert tuple(namespace.read("line").first()) == pytest.approx((7.1, 2), abs=0.01)
