SELECT team_a, team_b, count(*) AS played, count(*) FILTER (winner = team_a) AS wins_a,
       count(*) FILTER (winner = team_b) AS wins_b, played - wins_a - wins_b AS undecided,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT *, least(team1, team2) AS team_a, greatest(team1, team2) AS team_b
      FROM unique_matches WHERE team1 <> team2)
GROUP BY team_a, team_b
