SELECT date, id AS match_id, team1 AS home_team, team2 AS away_team, venue AS ground
FROM silver_matches
