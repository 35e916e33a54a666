WITH overs AS (
    SELECT DISTINCT match_id, inning, bowler, "over" FROM distinct_balls
), starts AS (
    SELECT *, (row_number() OVER (PARTITION BY match_id, inning, bowler ORDER BY "over"))::INTEGER
               AS spell
    FROM overs o
    WHERE NOT EXISTS (FROM overs p WHERE p.match_id = o.match_id AND p.inning = o.inning
                      AND p.bowler = o.bowler AND o.over::BIGINT - p.over IN (1, 2))
)
SELECT b.match_id, b.inning, b.bowler, spell, min(b.over) AS first_over, max(b.over) AS last_over,
       count(DISTINCT b.over) AS overs, count(*) FILTER (legal) AS legal_balls,
       sum(total_runs)::BIGINT AS runs_conceded, sum(is_wicket)::BIGINT AS wickets
FROM distinct_balls b ASOF JOIN starts s
    ON b.match_id = s.match_id AND b.inning = s.inning AND b.bowler = s.bowler AND b.over >= s.over
GROUP BY ALL
