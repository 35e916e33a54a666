SELECT bowler, count(*) FILTER (extras_type = 'wides') AS wides,
       count(*) FILTER (extras_type = 'noballs') AS noballs
FROM bronze_deliveries GROUP BY ALL
