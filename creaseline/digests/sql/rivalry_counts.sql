SELECT coalesce(array_to_string(list_sort([team1, team2]), '_'), '') AS rivalry, count(*) AS matches
FROM bronze_matches GROUP BY ALL
