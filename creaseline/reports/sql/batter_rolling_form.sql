SELECT *, count(*) OVER form AS form_matches, (sum(runs) OVER form)::BIGINT AS form_runs,
       100 * sum(runs) OVER form / sum(balls) OVER form AS form_strike_rate,
       (sum(runs) OVER career)::BIGINT AS career_runs
FROM (SELECT batter, match_id, day AS date, coalesce(sum(batsman_runs), 0)::BIGINT AS runs,
             count(*) AS balls
      FROM bronze_deliveries JOIN unique_matches ON match_id = id
      WHERE batter IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
WINDOW career AS (PARTITION BY batter ORDER BY date, match_id),
       form AS (PARTITION BY batter ORDER BY date, match_id ROWS 4 PRECEDING)
