WITH rates AS (
    SELECT season, batting_team AS team, phase || ' for' AS kind,
           6 * coalesce(sum(total_runs), 0) / nullif(count(ball), 0) AS rate
    FROM enriched GROUP BY ALL
    UNION ALL
    SELECT season, bowling_team, phase || ' against',
           6 * coalesce(sum(total_runs), 0) / nullif(count(ball), 0)
    FROM enriched GROUP BY ALL
)
SELECT season, team,
       max(rate) FILTER (kind = 'Powerplay for') AS powerplay_scored,
       max(rate) FILTER (kind = 'Middle for') AS middle_scored,
       max(rate) FILTER (kind = 'Death for') AS death_scored,
       max(rate) FILTER (kind = 'Powerplay against') AS powerplay_conceded,
       max(rate) FILTER (kind = 'Middle against') AS middle_conceded,
       max(rate) FILTER (kind = 'Death against') AS death_conceded
FROM rates WHERE team IS NOT NULL GROUP BY season, team
