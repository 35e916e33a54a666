SELECT season, match_type, count(*) AS matches FROM bronze_matches GROUP BY ALL
