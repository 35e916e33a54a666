WITH stands AS (
    SELECT batting_team, least(batter, non_striker) AS player_a,
           greatest(batter, non_striker) AS player_b, match_id, inning,
           coalesce(sum(batsman_runs), 0)::BIGINT AS stand
    FROM bronze_deliveries WHERE batting_team IS NOT NULL AND batter <> non_striker GROUP BY ALL
)
SELECT batting_team, player_a, player_b,
       (rank() OVER (PARTITION BY batting_team ORDER BY sum(stand) DESC))::INTEGER AS position,
       count(*) AS stands, sum(stand)::BIGINT AS runs, max(stand) AS best_stand,
       count(*) FILTER (stand >= 50) AS fifty_stands
FROM stands GROUP BY batting_team, player_a, player_b
QUALIFY position <= 5
