SELECT season, result, max(result_margin) AS widest_margin, max(target_runs) AS highest_target
FROM silver_matches GROUP BY ALL
