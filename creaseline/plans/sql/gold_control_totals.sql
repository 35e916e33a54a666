WITH totals (table_name, gold_total, silver_total) AS (
    SELECT unnest(['batting_scorecard', 'batter_season_stats', 'partnership_stats']),
           (SELECT coalesce(sum(batsman_runs), 0)::BIGINT FROM enriched),
           (SELECT coalesce(sum(batsman_runs), 0)::BIGINT FROM bronze_deliveries)
    UNION ALL
    SELECT unnest(['bowling_scorecard', 'bowler_season_stats', 'venue_stats', 'phase_stats']),
           (SELECT coalesce(sum(total_runs), 0)::BIGINT FROM enriched),
           (SELECT coalesce(sum(total_runs), 0)::BIGINT FROM bronze_deliveries)
    UNION ALL
    SELECT unnest(['match_summary', 'toss_analysis', 'toss_venue_analysis']), count(*), count(*)
    FROM bronze_matches
    UNION ALL
    SELECT 'team_season_stats', 2 * count(*), 2 * count(*) FROM bronze_matches
)
SELECT *, gold_total - silver_total AS difference FROM totals
