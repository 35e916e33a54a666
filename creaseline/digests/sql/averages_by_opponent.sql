SELECT batter, bowling_team, sum(batsman_runs)::BIGINT AS runs,
       count(*) FILTER (player_dismissed = batter) AS outs,
       round((runs / nullif(outs, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS runs_per_out,
       round((runs / greatest(outs, 1))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS batting_avg
FROM silver_deliveries GROUP BY batter, bowling_team
