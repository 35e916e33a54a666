"""Test the distributed operators against brute-force references on synthetic inputs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead, lit, row_number

from creaseline.operators import links
from creaseline.operators.blocked_window import BlockedWindow, compute_rolling_sums
from creaseline.operators.components import connected_components
from creaseline.operators.neighbours import nearest_neighbours
from creaseline.operators.page_rank import page_rank
from creaseline.operators.ridge import fit_crossed_effects
from tests.support.compare import collect_rows


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture
def small_shards(monkeypatch):
    """Lower the shard size so ordinary nodes count as hot keys and their links are sharded."""
    monkeypatch.setattr(links, "LINKS_PER_SHARD", 3)


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_blocked_windows_match_native_windows(spark, rng, block_width):
    rows = [
        (rng.choice("aaab"), rng.randrange(60), n, rng.randrange(-3, 9))
        for n in range(200)
    ]
    df = spark.createDataFrame(
        [*rows, ("alone", 0, 0, 1)], "key string, day int, n int, v int"
    )
    block = floor(col("day") / block_width)
    strict, tied = (
        BlockedWindow(["key"], order, block) for order in (["day", "n"], ["day"])
    )
    actual = strict.apply(
        tied.apply(df, rank=tied.rank()),
        total=strict.running_sum("v"),
        number=strict.row_number(),
        before=strict.previous("v"),
        after=strict.following("v"),
    )
    window = Window.partitionBy("key").orderBy("day", "n")
    rank = F.rank().over(Window.partitionBy("key").orderBy("day"))
    window_functions = F.sum("v"), row_number(), lag("v"), lead("v")
    expected = df.select(
        "*", rank, *[function.over(window) for function in window_functions]
    )
    assert collect_rows(actual) == collect_rows(expected)


@pytest.mark.parametrize("chunk", [2, 8, 1000])
def test_rolling_sums_span_chunk_boundaries(spark, chunk):
    df = spark.range(1, 31).select(lit("key").alias("key"), "id")
    sums = compute_rolling_sums(df, "key", "id", 5, {"recent": "id"}, chunk)
    expected = [(n, sum(range(max(1, n - 4), n + 1))) for n in range(1, 31)]
    assert collect_rows(sums, "id", "recent") == Counter(expected)


def test_page_rank_matches_power_iteration(spark, rng, small_shards):
    num_nodes = 25
    edges = [
        (rng.randrange(20), rng.randrange(23), rng.randrange(4)) for _ in range(90)
    ]
    edges += [(0, node, 1) for node in range(1, 23)] + [(23, 24, 0)]
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] += weight
    scores = uniform = np.full(num_nodes, 1 / num_nodes)
    transition_matrix = np.array(
        [row / row.sum() if row.any() else uniform for row in weights]
    )
    for _ in range(7):
        scores = 0.15 / num_nodes + 0.85 * scores @ transition_matrix

    df = spark.createDataFrame(edges, "source long, target long, weight long")
    ranked = page_rank(df, iterations=7).orderBy("node").toPandas()
    assert list(ranked.score) == pytest.approx(scores, rel=1e-12)
    assert list(ranked.incoming) == list(weights.sum(axis=0))
    assert list(ranked.outgoing) == list(weights.sum(axis=1))


def test_crossed_effects_match_closed_form_solution(spark, rng, small_shards):
    cells = {
        (rng.randrange(12), rng.randrange(9)): rng.choice([1, 30, 900])
        for _ in range(45)
    }
    cells[12, 9] = 5
    observed = [(r, c, n, n * rng.uniform(-1, 2)) for (r, c), n in cells.items()]
    levels = sorted({("r", r) for r, _ in cells} | {("c", c) for _, c in cells})
    normal_matrix = 120.0 * np.eye(len(levels))
    rhs = np.zeros(len(levels))
    for r, c, count, excess in observed:
        indices = [levels.index(("r", r)), levels.index(("c", c))]
        normal_matrix[np.ix_(indices, indices)] += count
        rhs[indices] += excess

    df = spark.createDataFrame(
        observed, "r int, c int, observations long, excess double"
    )
    effects = fit_crossed_effects(df, "r", "c", penalty=120.0).collect()
    assert {(row.factor, row.level): row.effect for row in effects} == pytest.approx(
        dict(zip(levels, np.linalg.solve(normal_matrix, rhs), strict=True)), abs=1e-6
    )


def test_connected_components_handle_long_chains_stars_and_singletons(spark, rng):
    chain = rng.sample(range(300), 300)
    star = range(1000, 1100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(1000, n) for n in star],
        (-1, -1),
        (-2, -3),
    ]
    labelled = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    ).collect()
    members = defaultdict(list)
    for row in labelled:
        members[row.component].append(row.node)
    assert sorted(map(sorted, members.values())) == [
        [-3, -2],
        [-1],
        sorted(chain),
        list(star),
    ]


@pytest.mark.parametrize("size", [1, 2, 6, 700])
def test_nearest_neighbours_are_exact(spark, rng, size):
    def sample_point():
        draw = rng.random()
        if draw < 0.33:
            return (0.5, 0.5, 0.5)
        scale = 0.001 if draw < 0.66 else 1
        return tuple(round(rng.random() * scale, 4) for _ in range(3))

    points = [(1.0, 1.0, 1.0), *[sample_point() for _ in range(size - 1)]]
    rows = [(name, *point) for name, point in enumerate(points)]
    df = spark.createDataFrame(rows, "name int, a double, b double, c double")
    neighbours = defaultdict(list)
    for row in sorted(
        nearest_neighbours(df, "name", "abc", [*map(col, "abc")], 5).collect()
    ):
        assert row.distance == pytest.approx(
            math.dist(points[row.name], points[row.neighbour])
        )
        neighbours[row.name].append(row)

    for name, point in enumerate(points):
        expected = sorted(math.dist(point, other) for other in points)[1:6]
        assert [row.distance for row in neighbours[name]] == pytest.approx(expected)
        assert [row.position for row in neighbours[name]] == list(
            range(1, len(expected) + 1)
        )
        assert len({row.neighbour for row in neighbours[name]} - {name}) == len(
            expected
        )
