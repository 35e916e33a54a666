SELECT bowler, count(*) AS balls, count(*) FILTER (total_runs = 0) AS dots,
       round((dots / balls * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS dot_pct
FROM bronze_deliveries GROUP BY bowler
