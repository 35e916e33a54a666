WITH touched AS (
    SELECT season FROM bronze_matches SEMI JOIN match_feed USING (id)
    UNION SELECT season FROM latest_match_messages WHERE op <> 'delete'
), records AS (
    SELECT season, team, count(*) AS matches_played, count(*) FILTER (team = winner) AS wins,
           count(*) FILTER (team <> winner AND result <> 'no result') AS losses,
           count(*) FILTER (result = 'no result') AS no_results
    FROM (SELECT season, unnest([team1, team2]) AS team, coalesce(winner, 'No Result') AS winner,
                 result
          FROM merged_matches)
    GROUP BY ALL
)
SELECT *, 2 * wins + no_results AS points,
       EXISTS (FROM touched WHERE touched.season IS NOT DISTINCT FROM records.season) AS rewritten
FROM records
