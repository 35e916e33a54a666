WITH earlier AS (
    SELECT season, batter, batting_team, coalesce(sum(batsman_runs), 0)::BIGINT AS runs,
           count(ball) AS balls, count(DISTINCT match_id) AS matches
    FROM season_balls GROUP BY ALL
), later AS (
    SELECT season, batter, batting_team, coalesce(sum(batsman_runs), 0)::BIGINT AS runs,
           count(ball) AS balls, count(DISTINCT match_id) AS matches
    FROM merged_deliveries LEFT JOIN merged_matches ON match_id = id GROUP BY ALL
)
SELECT coalesce(o.season, n.season) AS season, coalesce(o.batter, n.batter) AS batter,
       coalesce(o.batting_team, n.batting_team) AS batting_team,
       CASE WHEN o.runs IS NULL THEN 'insert' WHEN n.runs IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       o.runs AS old_runs, o.balls AS old_balls, o.matches AS old_matches,
       n.runs AS new_runs, n.balls AS new_balls, n.matches AS new_matches
FROM earlier o FULL JOIN later n
    ON o.season IS NOT DISTINCT FROM n.season AND o.batter IS NOT DISTINCT FROM n.batter
       AND o.batting_team IS NOT DISTINCT FROM n.batting_team
WHERE [o.runs, o.balls, o.matches] IS DISTINCT FROM [n.runs, n.balls, n.matches]
