SELECT match_id, inning, batting_team, sum(total_runs)::BIGINT AS runs,
       sum(is_wicket)::BIGINT AS wickets, count(ball) AS balls
FROM bronze_deliveries GROUP BY ALL
