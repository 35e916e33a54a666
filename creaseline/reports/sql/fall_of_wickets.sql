WITH running AS (
    SELECT *, (sum(total_runs) OVER so_far)::BIGINT AS score,
           count(*) FILTER (legal) OVER so_far AS balls
    FROM distinct_balls WINDOW so_far AS (PARTITION BY match_id, inning ORDER BY "over", ball)
), wickets AS (
    SELECT match_id, inning, "over", ball, score, balls, min(player_dismissed) AS player_dismissed
    FROM running WHERE is_wicket = 1 GROUP BY ALL
)
SELECT match_id, inning, (row_number() OVER in_order)::INTEGER AS wicket_number, "over", ball,
       player_dismissed, score, score - coalesce(lag(score) OVER in_order, 0) AS stand_runs,
       balls - coalesce(lag(balls) OVER in_order, 0) AS stand_balls
FROM wickets WINDOW in_order AS (PARTITION BY match_id, inning ORDER BY "over", ball)
