SELECT match_id, inning, if(dismissal_kind = 'caught and bowled', bowler, fielder) AS player,
       count(*) FILTER (dismissal_kind LIKE 'caught%') AS catches,
       count(*) FILTER (dismissal_kind = 'stumped') AS stumpings,
       count(*) FILTER (dismissal_kind = 'run out') AS run_outs, count(*) AS dismissals
FROM distinct_balls
WHERE is_wicket = 1 AND dismissal_kind IN ('caught', 'caught and bowled', 'stumped', 'run out')
  AND player NOT IN ('', 'NA')
GROUP BY ALL
