SELECT id AS match_id, season, team, if(team = winner, 1, 0) AS wins,
       if(team <> winner AND result <> 'no result', 1, 0) AS losses,
       if(result = 'no result', 1, 0) AS no_results
FROM team_entries
