SELECT *,
       round((toss_winner_also_won / toss_count * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS toss_win_match_pct
FROM (SELECT season, toss_decision, count(*) AS toss_count,
             count(*) FILTER (winner = toss_winner) AS toss_winner_also_won
      FROM silver_matches GROUP BY ALL)
