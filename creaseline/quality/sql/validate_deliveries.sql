SELECT * FROM (
    SELECT match_id, inning, "over", ball, concat_ws(',',
        CASE WHEN match_id IS NULL OR inning IS NULL OR "over" IS NULL OR ball IS NULL
             THEN 'missing_key' END,
        CASE WHEN batting_team IS NULL OR bowling_team IS NULL OR batter IS NULL
                  OR bowler IS NULL OR non_striker IS NULL THEN 'missing_name' END,
        CASE WHEN batter = non_striker THEN 'same_batters' END,
        CASE WHEN coalesce(batsman_runs, -1) < 0 OR coalesce(extra_runs, -1) < 0
                  OR coalesce(total_runs, -1) < 0 OR batsman_runs > 7
                  OR total_runs <> batsman_runs::BIGINT + extra_runs THEN 'bad_runs' END,
        CASE WHEN extras_type NOT IN ('wides', 'noballs', 'legbyes', 'byes', 'penalty')
             THEN 'bad_extras' END,
        CASE WHEN is_wicket IS DISTINCT FROM if(coalesce(player_dismissed, '') IN ('', 'NA'), 0, 1)
             THEN 'bad_wicket' END,
        CASE WHEN NOT EXISTS (FROM bronze_matches WHERE id = match_id) THEN 'no_match' END
    ) AS failed_rules
    FROM bronze_deliveries
) WHERE failed_rules <> ''
