SELECT batter, sum(if(batsman_runs >= 4, batsman_runs, 0))::BIGINT AS boundary_runs
FROM bronze_deliveries GROUP BY ALL
