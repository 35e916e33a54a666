SELECT id, target_runs, if(target_runs BETWEEN 160 AND 199, 1, 0) AS is_competitive,
       if(target_runs >= 200, 1, 0) AS is_steep
FROM silver_matches
