SELECT table_name, row_count FROM published_counts
WHERE table_name IN ('batting_scorecard', 'bowling_scorecard', 'batter_season_stats',
                     'bowler_season_stats', 'partnership_stats', 'venue_stats', 'phase_stats')
