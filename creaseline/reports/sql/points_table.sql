WITH records AS (
    SELECT season, team, count(*) AS played,
           2 * count(*) FILTER (winner = team) + count(*) FILTER (result = 'no result') AS points
    FROM (SELECT *, unnest(list_distinct([team1, team2])) AS team FROM unique_matches)
    WHERE season IS NOT NULL GROUP BY season, team
), innings AS (
    SELECT season, batting_team, bowling_team, sum(total_runs) AS runs,
           if(sum(is_wicket) >= 10, 120, count(*) FILTER (legal)) AS balls
    FROM distinct_balls JOIN unique_matches ON match_id = id
    WHERE inning IN (1, 2) AND result IN ('runs', 'wickets', 'tie')
    GROUP BY season, match_id, inning, batting_team, bowling_team
), rated AS (
    SELECT *,
           (SELECT 6 * sum(runs) / nullif(sum(balls), 0) FROM innings i
            WHERE i.season = r.season AND batting_team = team)
           - (SELECT 6 * sum(runs) / nullif(sum(balls), 0) FROM innings i
              WHERE i.season = r.season AND bowling_team = team) AS net_run_rate
    FROM records r
)
SELECT *, (rank() OVER (PARTITION BY season
                        ORDER BY points DESC, net_run_rate DESC NULLS LAST))::INTEGER AS position
FROM rated
