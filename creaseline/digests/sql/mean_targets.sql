SELECT city,
       round((sum(target_runs) / count(target_runs))::TEXT::DECIMAL(38, 18), 1)::DOUBLE
           AS mean_target
FROM silver_matches GROUP BY city
