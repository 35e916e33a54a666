"""Check approximate aggregates against exact results."""

import pytest

from creaseline.reports import queries
from tests.support.compare import run_sql

SEASON_JOIN_SQL = "bronze_deliveries LEFT JOIN bronze_matches ON match_id = id"


@pytest.fixture(params=["large", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param).folder


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT if(grouping(season) = 1, 'all', 'season'), season, count(*),
                   count(DISTINCT batter), count(DISTINCT bowler),
                   count(DISTINCT (batter, bowler)) FILTER (batter || bowler IS NOT NULL)
            FROM {SEASON_JOIN_SQL} GROUP BY ROLLUP (season)""",
    )
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in zip(*exact.to_pydict().values(), strict=True)
    }
    estimates = queries.approx_season_participants(spark, folder).collect()
    assert {row[:3]: row[3:] for row in estimates} == expected


def test_percentiles_are_observed_scores_within_half_percent_rank_error(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT season, list(score) FROM (
                SELECT season, coalesce(sum(batsman_runs), 0)::BIGINT AS score FROM {SEASON_JOIN_SQL}
                GROUP BY season, match_id, inning, batting_team, batter)
            GROUP BY season""",
    )
    scores_by_season = dict(zip(*exact.to_pydict().values(), strict=True))
    estimates = queries.approx_score_percentiles(spark, folder).collect()
    assert (
        len(estimates)
        == len({row[:2] for row in estimates})
        == 4 * len(scores_by_season)
    )
    for season, percentile, innings, score in estimates:
        scores, quantile = scores_by_season[season], percentile / 100
        assert innings == len(scores) and score in scores
        assert sum(other < score for other in scores) <= (quantile + 0.005) * innings
        assert sum(other <= score for other in scores) >= (quantile - 0.005) * innings
