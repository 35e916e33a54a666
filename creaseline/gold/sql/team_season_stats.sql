SELECT *, 2 * wins + no_results AS points,
       round((wins / matches_played * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS win_pct
FROM (SELECT season, team, count(*) AS matches_played, count(*) FILTER (team = winner) AS wins,
             count(*) FILTER (team <> winner AND result <> 'no result') AS losses,
             count(*) FILTER (result = 'no result') AS no_results
      FROM team_entries GROUP BY ALL)
