SELECT inning, "over", sum(total_runs)::BIGINT AS runs, count(ball) AS balls,
       round((runs / (nullif(balls, 0) / 6))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS run_rate
FROM bronze_deliveries GROUP BY inning, "over"
