SELECT bowling_team, count(DISTINCT bowler) AS bowlers, count(ball) AS balls
FROM bronze_deliveries GROUP BY ALL
