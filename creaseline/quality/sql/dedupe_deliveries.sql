SELECT * EXCLUDE (n), (sum(n) OVER same_ball)::BIGINT AS copies, count(*) OVER same_ball AS versions
FROM (SELECT *, count(*) AS n FROM bronze_deliveries GROUP BY ALL)
WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL
WINDOW same_ball AS (PARTITION BY match_id, inning, "over", ball)
QUALIFY 1 = row_number() OVER (same_ball ORDER BY
    n DESC, batting_team, bowling_team, batter, bowler, non_striker, batsman_runs, extra_runs,
    total_runs, extras_type, is_wicket, player_dismissed, dismissal_kind, fielder)
