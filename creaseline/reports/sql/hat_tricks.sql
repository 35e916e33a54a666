WITH deliveries AS (
    SELECT match_id, inning, bowler, ["over", ball] AS place,
           bool_or(is_wicket = 1 AND credited) AS struck
    FROM distinct_balls WHERE bowler IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, inning, bowler ORDER BY place)
              - row_number() OVER (PARTITION BY match_id, inning, bowler, struck ORDER BY place)
              AS island
    FROM deliveries
)
SELECT match_id, inning, bowler, min(place)[1] AS start_over, min(place)[2] AS start_ball,
       max(place)[1] AS end_over, max(place)[2] AS end_ball, count(*) AS wickets
FROM islands WHERE struck GROUP BY match_id, inning, bowler, island HAVING count(*) >= 3
