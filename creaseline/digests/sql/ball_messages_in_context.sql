SELECT event_id, op, match_id, id, season, match_year, match_month, venue, city
FROM ball_feed LEFT JOIN silver_matches ON match_id = id
