SELECT id, winner, if(result = 'runs', result_margin, NULL) AS winning_margin_runs,
       if(result = 'wickets', result_margin, NULL) AS winning_margin_wickets
FROM silver_matches
