SELECT * REPLACE (coalesce(city, 'Unknown') AS city,
                  coalesce(player_of_match, 'No Award') AS player_of_match,
                  coalesce(winner, 'No Result') AS winner, coalesce(method, 'Normal') AS method)
FROM bronze_matches
