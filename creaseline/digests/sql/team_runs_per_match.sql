SELECT *,
       round((runs / nullif(matches, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS runs_per_match,
       round((balls / 6)::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS overs
FROM (SELECT batting_team, count(DISTINCT match_id) AS matches, sum(total_runs)::BIGINT AS runs,
             count(ball) AS balls
      FROM bronze_deliveries GROUP BY ALL)
