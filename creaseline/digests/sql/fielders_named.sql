SELECT dismissal_kind, count(ball) AS balls,
       count(*) FILTER (fielder NOT IN ('', 'NA')) AS with_fielder
FROM bronze_deliveries GROUP BY ALL
