-- The standings of each team and season are worked out afresh for every moment that can matter.
WITH versions AS (
    SELECT id, season, team1, team2, winner, result, op, event_time::TIMESTAMP AS since, event_id
    FROM (SELECT DISTINCT * FROM match_feed)
    UNION ALL
    SELECT id, season, team1, team2, winner, result, 'bronze', TIMESTAMP '-infinity', 0
    FROM bronze_matches
), entries AS (
    SELECT id, since, event_id, season, unnest([team1, team2]) AS team,
           coalesce(winner, 'No Result') AS winner, result
    FROM versions WHERE op <> 'delete'
), moments AS (
    SELECT season, team, since AS moment FROM entries
    UNION SELECT e.season, e.team, v.since FROM entries e JOIN versions v USING (id)
), standing AS (
    SELECT m.*, e.winner, e.result
    FROM moments m JOIN entries e
      ON e.season IS NOT DISTINCT FROM m.season AND e.team IS NOT DISTINCT FROM m.team
    WHERE e.since <= m.moment AND NOT EXISTS (
        FROM versions v
        WHERE v.id = e.id AND v.since <= m.moment AND (v.since, v.event_id) > (e.since, e.event_id))
), figures AS (
    SELECT season, team, moment, count(winner) AS matches_played,
           count(*) FILTER (team = winner) AS wins,
           count(*) FILTER (team <> winner AND result <> 'no result') AS losses,
           count(*) FILTER (result = 'no result') AS no_results
    FROM (FROM standing UNION ALL BY NAME FROM moments) GROUP BY ALL
), changes AS (
    FROM figures
    QUALIFY [matches_played, wins, losses, no_results] IS DISTINCT FROM
        lag([matches_played, wins, losses, no_results]) OVER (PARTITION BY season, team ORDER BY moment)
)
SELECT season, team, nullif(moment, '-infinity') AS valid_from,
       lead(moment) OVER (PARTITION BY season, team ORDER BY moment) AS valid_to,
       matches_played, wins, losses, no_results, 2 * wins + no_results AS points
FROM changes QUALIFY matches_played > 0
