WITH games AS (
    SELECT team, day, coalesce(winner = team, false) AS won,
           row_number() OVER (PARTITION BY team ORDER BY day, id) AS nth
    FROM (SELECT *, unnest(list_distinct([team1, team2])) AS team FROM unique_matches)
    WHERE day IS NOT NULL AND result IS DISTINCT FROM 'no result'
), longest AS (
    SELECT team, count(*) AS length, min(day) AS streak_start, max(day) AS streak_end
    FROM (SELECT *, nth - row_number() OVER (PARTITION BY team ORDER BY nth) AS island
          FROM games WHERE won)
    GROUP BY team, island
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, island) = 1
), records AS (
    SELECT team, count(*) AS matches, count(*) FILTER (won) AS wins,
           count(*) - coalesce(max(nth) FILTER (NOT won), 0) AS current_streak
    FROM games GROUP BY team
)
SELECT team, matches, wins, coalesce(length, 0) AS longest_streak, streak_start, streak_end,
       current_streak
FROM records LEFT JOIN longest USING (team)
