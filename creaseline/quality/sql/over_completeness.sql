SELECT * FROM (
    SELECT match_id, inning, "over", max(ball) AS last_ball,
           max(ball) - count(DISTINCT ball) AS missing_balls,
           count(DISTINCT ball) FILTER (legal) AS legal_balls, count(DISTINCT bowler) AS bowlers
    FROM distinct_balls WHERE ball >= 1 GROUP BY ALL
)
QUALIFY missing_balls > 0 OR bowlers > 1 OR legal_balls > 6
        OR legal_balls < 6 AND "over" < max("over") OVER (PARTITION BY match_id, inning)
