SELECT batter, count(*) AS sixes, (sum(count(*)) OVER ())::BIGINT AS all_sixes
FROM bronze_deliveries WHERE batsman_runs = 6 AND batter IS NOT NULL GROUP BY batter
QUALIFY 1000 * sixes >= all_sixes
