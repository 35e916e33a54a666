SELECT season, team, count(*) AS matches_played, count(*) FILTER (team = winner) AS wins,
       count(*) FILTER (team <> winner AND result <> 'no result') AS losses,
       count(*) FILTER (result = 'no result') AS no_results, 2 * wins + no_results AS points
FROM (SELECT season, unnest([team1, team2]) AS team, coalesce(winner, 'No Result') AS winner, result
      FROM latest_match_messages WHERE op <> 'delete' AND result IS NOT NULL)
GROUP BY season, team
