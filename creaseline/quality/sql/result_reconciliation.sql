WITH innings AS (
    SELECT match_id, inning, sum(total_runs)::BIGINT AS runs, sum(is_wicket)::BIGINT AS wickets
    FROM distinct_balls GROUP BY ALL
)
SELECT m.id AS match_id, a.runs AS first_runs, b.runs AS second_runs, b.wickets AS second_wickets,
       CASE WHEN a.runs > b.runs THEN 'runs' WHEN a.runs < b.runs THEN 'wickets'
            ELSE 'tie' END AS derived_result,
       CASE WHEN a.runs > b.runs THEN a.runs - b.runs
            WHEN a.runs < b.runs THEN 10 - b.wickets END AS derived_margin,
       m.result AS recorded_result, m.margin AS recorded_margin,
       derived_result IS NOT DISTINCT FROM m.result
           AND derived_margin IS NOT DISTINCT FROM m.margin AS agrees
FROM unique_matches m
JOIN innings a ON a.match_id = m.id AND a.inning = 1
JOIN innings b ON b.match_id = m.id AND b.inning = 2
WHERE coalesce(m.method, 'NA') = 'NA'
