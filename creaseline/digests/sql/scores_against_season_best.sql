SELECT *, CASE WHEN season IS NOT NULL AND batter IS NOT NULL
               THEN max(runs_scored) OVER (PARTITION BY season, batter) END AS highest_score
FROM (SELECT season, batter, match_id, inning, sum(batsman_runs)::BIGINT AS runs_scored
      FROM enriched GROUP BY match_id, season, inning, batting_team, batter)
