WITH running AS (
    SELECT match_id, inning, batter, "over", ball, sum(batsman_runs) OVER so_far AS score,
           count(*) FILTER (faced) OVER so_far AS balls_taken
    FROM distinct_balls WHERE batter IS NOT NULL
    WINDOW so_far AS (PARTITION BY match_id, inning, batter ORDER BY "over", ball)
), reached AS (
    SELECT match_id, inning, batter, milestone, "over", ball, balls_taken
    FROM running JOIN (VALUES (50), (100)) marks (milestone) ON score >= milestone
    QUALIFY 1 = row_number() OVER (PARTITION BY match_id, inning, batter, milestone
                                   ORDER BY "over", ball)
)
SELECT *, rank() OVER (PARTITION BY milestone ORDER BY balls_taken) AS position FROM reached
