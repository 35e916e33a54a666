SELECT bowling_team, extras_type, sum(extra_runs)::BIGINT AS extra_runs
FROM silver_deliveries GROUP BY ALL
