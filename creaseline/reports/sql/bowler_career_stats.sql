WITH careers AS (
    SELECT bowler, count(DISTINCT (match_id, inning)) AS innings,
           count(DISTINCT match_id) AS matches, count(ball) AS balls_bowled,
           coalesce(sum(total_runs), 0)::BIGINT AS runs_conceded,
           coalesce(sum(is_wicket), 0)::BIGINT AS wickets
    FROM bronze_deliveries GROUP BY ALL
), best AS (
    SELECT bowler, coalesce(sum(is_wicket), 0)::BIGINT AS best_wickets,
           coalesce(sum(total_runs), 0)::BIGINT AS best_runs
    FROM bronze_deliveries GROUP BY bowler, match_id, inning
    QUALIFY row_number() OVER (PARTITION BY bowler ORDER BY best_wickets DESC, best_runs) = 1
)
SELECT *,
       round((runs_conceded / (nullif(balls_bowled, 0) / 6))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS economy_rate,
       round((runs_conceded / if(wickets > 0, wickets, NULL))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS bowling_avg
FROM careers JOIN best USING (bowler)
