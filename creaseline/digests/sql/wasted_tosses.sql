SELECT id, toss_winner,
       nullif(nullif(winner, ''), 'NA') <> nullif(nullif(toss_winner, ''), 'NA')
           AND nullif(nullif(result, ''), 'NA') <> 'no result' AS toss_wasted
FROM bronze_matches
