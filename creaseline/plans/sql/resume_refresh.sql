SELECT *,
       if(layer = 'silver'
          OR table_name IN ('match_summary', 'batting_scorecard', 'bowling_scorecard'), 1, 2)
           AS attempt
FROM published_counts
