SELECT team, count(*) FILTER (team = winner) AS wins,
       count(*) FILTER (result = 'no result') AS no_results, 2 * wins + no_results AS points
FROM team_entries GROUP BY team
