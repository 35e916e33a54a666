SELECT season, bowler, max(haul)::BIGINT AS best_bowling_wickets,
       count(*) FILTER (haul >= 5) AS five_wicket_hauls,
       count(*) FILTER (haul IN (3, 4)) AS three_wicket_hauls
FROM (SELECT season, bowler, sum(is_wicket) AS haul
      FROM enriched GROUP BY match_id, season, inning, bowling_team, bowler)
GROUP BY ALL
