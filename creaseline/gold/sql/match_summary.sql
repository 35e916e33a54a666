SELECT id AS match_id, season, match_year, match_month, city, venue, date, team1, team2,
       toss_winner, toss_decision, winner, result, result_margin, target_runs, target_overs,
       is_super_over, method, player_of_match, umpire1, umpire2,
       if(winner = toss_winner, 1, 0) AS toss_winner_won_match,
       if(result = 'runs', result_margin, NULL) AS winning_margin_runs,
       if(result = 'wickets', result_margin, NULL) AS winning_margin_wickets
FROM silver_matches
