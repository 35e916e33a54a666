SELECT season, batter, max(score)::BIGINT AS highest_score,
       count(*) FILTER (score BETWEEN 50 AND 99) AS fifties,
       count(*) FILTER (score >= 100) AS hundreds,
       count(*) FILTER (score = 0 AND outs = 1) AS ducks
FROM (SELECT season, batter, sum(batsman_runs) AS score,
             count(*) FILTER (player_dismissed = batter) AS outs
      FROM enriched GROUP BY match_id, season, inning, batting_team, batter)
GROUP BY ALL
