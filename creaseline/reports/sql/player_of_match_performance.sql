WITH batting AS (
    SELECT match_id, batter, coalesce(sum(batsman_runs), 0)::BIGINT AS runs,
           (rank() OVER (PARTITION BY match_id ORDER BY runs DESC))::INTEGER AS batting_rank
    FROM bronze_deliveries WHERE batter IS NOT NULL GROUP BY match_id, batter
), bowling AS (
    SELECT match_id, bowler, coalesce(sum(is_wicket), 0)::BIGINT AS wickets,
           (rank() OVER (PARTITION BY match_id ORDER BY wickets DESC))::INTEGER AS bowling_rank
    FROM bronze_deliveries WHERE bowler IS NOT NULL GROUP BY match_id, bowler
)
SELECT id AS match_id, player_of_match, runs, wickets, batting_rank, bowling_rank
FROM unique_matches
LEFT JOIN batting ON batting.match_id = id AND batter = player_of_match
LEFT JOIN bowling ON bowling.match_id = id AND bowler = player_of_match
WHERE player_of_match NOT IN ('', 'NA')
