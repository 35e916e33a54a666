SELECT match_year, match_month, count(*) AS matches FROM silver_matches GROUP BY ALL
