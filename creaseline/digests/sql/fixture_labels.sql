SELECT id, concat_ws('_', season, team1, team2) AS label FROM bronze_matches
