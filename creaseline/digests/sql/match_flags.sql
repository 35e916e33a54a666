SELECT id, is_super_over, if(winner = toss_winner, 1, 0) AS toss_winner_won,
       if(winner = team1, 1, 0) AS home_win
FROM silver_matches
