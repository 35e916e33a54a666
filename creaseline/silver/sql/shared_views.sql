-- The views that every statement may use. Statements round a ratio by way of its decimal text,
-- because Spark rounds the shortest decimal form of a double and DuckDB its binary value.
WITH read_matches AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(trim(date, ' '), '(?s)\d{4}-\d{2}-\d{2}([ T].*)?')
                     AND trim(date, ' ') NOT LIKE '0000%'
                THEN try_cast(left(trim(date, ' '), 10) AS DATE) END AS day,
           CASE WHEN regexp_full_match(result_margin, '[-+0-9.eE ]+')
                     AND isfinite(try_cast(result_margin AS DOUBLE))
                THEN try_cast(result_margin AS DOUBLE) END AS margin,
           CASE WHEN regexp_full_match(target_runs, '[-+0-9.eE ]+')
                THEN try_cast(trunc(try_cast(target_runs AS DOUBLE)) AS INTEGER) END AS target,
           CASE WHEN regexp_full_match(target_overs, '[-+0-9.eE ]+')
                     AND isfinite(try_cast(target_overs AS DOUBLE))
                THEN try_cast(target_overs AS DOUBLE) END AS overs,
           CASE WHEN regexp_full_match(trim(target_runs, ' '), '\d{1,9}(\.\d+)?')
                THEN split_part(trim(target_runs), '.', 1)::BIGINT END AS chase_target,
           CASE WHEN regexp_full_match(trim(target_overs, ' '), '\d{1,9}(\.\d+)?')
                THEN 6 * split_part(trim(target_overs), '.', 1)::BIGINT
                     + ('0' || left(split_part(trim(target_overs), '.', 2), 1))::BIGINT
                END AS chase_balls
    FROM bronze_matches
), silver_matches AS NOT MATERIALIZED (
    SELECT id, season, coalesce(city, 'Unknown') AS city, day AS date, match_type,
           coalesce(player_of_match, 'No Award') AS player_of_match, venue, team1, team2,
           toss_winner, toss_decision, coalesce(winner, 'No Result') AS winner, result,
           margin AS result_margin, target AS target_runs, overs AS target_overs,
           if(super_over = 'Y', 1, 0) AS is_super_over, coalesce(method, 'Normal') AS method,
           umpire1, umpire2, year(day)::INTEGER AS match_year, month(day)::INTEGER AS match_month
    FROM read_matches
), silver_deliveries AS NOT MATERIALIZED (
    SELECT * REPLACE (coalesce(extras_type, 'none') AS extras_type,
                      coalesce(player_dismissed, 'not_out') AS player_dismissed,
                      coalesce(dismissal_kind, 'not_out') AS dismissal_kind,
                      coalesce(fielder, 'none') AS fielder),
           if(batsman_runs >= 4, 1, 0) AS is_boundary,
           if(batsman_runs = 6, 1, 0) AS is_six,
           if(batsman_runs = 4, 1, 0) AS is_four
    FROM bronze_deliveries
), enriched AS NOT MATERIALIZED (
    -- Silver balls, once for every match row with their id.
    SELECT d.*, m.id, m.season, m.match_year, m.match_month, m.venue, m.city,
           CASE WHEN d.over <= 6 THEN 'Powerplay' WHEN d.over <= 15 THEN 'Middle'
                ELSE 'Death' END AS phase,
           CASE WHEN batter IS NULL OR non_striker IS NULL THEN coalesce(batter, non_striker, '')
                ELSE least(batter, non_striker) || '_' || greatest(batter, non_striker) END AS pair
    FROM silver_deliveries d LEFT JOIN silver_matches m ON d.match_id = m.id
), marked_balls AS NOT MATERIALIZED (
    -- Raw balls with what the laws say about each.
    SELECT *,
           coalesce(extras_type, '') NOT IN ('wides', 'noballs') AS legal,
           extras_type IS DISTINCT FROM 'wides' AS faced,
           coalesce(dismissal_kind, '') IN
               ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket') AS credited
    FROM bronze_deliveries
), season_balls AS NOT MATERIALIZED (
    SELECT d.*, m.season FROM marked_balls d LEFT JOIN bronze_matches m ON d.match_id = m.id
), distinct_balls AS NOT MATERIALIZED (
    -- Each different raw ball with a full key once, its null runs and wickets then read as 0.
    SELECT * REPLACE (coalesce(batsman_runs, 0)::BIGINT AS batsman_runs,
                      coalesce(extra_runs, 0)::BIGINT AS extra_runs,
                      coalesce(total_runs, 0)::BIGINT AS total_runs,
                      coalesce(is_wicket, 0)::BIGINT AS is_wicket)
    FROM (SELECT DISTINCT * FROM marked_balls)
    WHERE match_id IS NOT NULL AND inning IS NOT NULL AND "over" IS NOT NULL AND ball IS NOT NULL
), unique_matches AS NOT MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT * FROM read_matches WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
), team_entries AS NOT MATERIALIZED (
    SELECT id, season, unnest([team1, team2]) AS team, winner, result FROM silver_matches
), latest_match_messages AS NOT MATERIALIZED (
    SELECT * FROM match_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC, event_id DESC) = 1
), latest_ball_messages AS NOT MATERIALIZED (
    SELECT * FROM ball_feed
    QUALIFY row_number() OVER (PARTITION BY match_id, inning, "over", ball
                               ORDER BY event_time DESC, event_id DESC) = 1
), merged_matches AS NOT MATERIALIZED (
    SELECT *, NULL::BIGINT AS last_event_id FROM bronze_matches ANTI JOIN match_feed USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (event_id, event_time, sent_at, op), event_id AS last_event_id
    FROM latest_match_messages WHERE op <> 'delete'
), merged_deliveries AS NOT MATERIALIZED (
    SELECT *, NULL::BIGINT AS last_event_id
    FROM bronze_deliveries ANTI JOIN ball_feed USING (match_id, inning, "over", ball)
    UNION ALL BY NAME
    SELECT * EXCLUDE (event_id, event_time, sent_at, op, note), event_id AS last_event_id
    FROM latest_ball_messages WHERE op <> 'delete'
), published_counts (layer, table_name, row_count) AS NOT MATERIALIZED (
    SELECT 'silver', 'matches', count(*) FROM bronze_matches
    UNION ALL SELECT 'silver', 'deliveries', count(*) FROM bronze_deliveries
    UNION ALL SELECT 'gold', 'match_summary', count(*) FROM bronze_matches
    UNION ALL SELECT 'gold', 'team_season_stats', count(DISTINCT (season, team)) FROM team_entries
    UNION ALL SELECT 'gold', 'toss_analysis',
        count(DISTINCT (season, toss_decision)) FROM bronze_matches
    UNION ALL SELECT 'gold', 'toss_venue_analysis',
        count(DISTINCT (venue, toss_decision)) FROM bronze_matches
    UNION ALL SELECT 'gold', 'batting_scorecard',
        count(DISTINCT (match_id, season, inning, batting_team, batter)) FROM enriched
    UNION ALL SELECT 'gold', 'bowling_scorecard',
        count(DISTINCT (match_id, season, inning, bowling_team, bowler)) FROM enriched
    UNION ALL SELECT 'gold', 'batter_season_stats',
        count(DISTINCT (season, batting_team, batter)) FROM enriched
    UNION ALL SELECT 'gold', 'bowler_season_stats',
        count(DISTINCT (season, bowling_team, bowler)) FROM enriched
    UNION ALL SELECT 'gold', 'partnership_stats',
        count(DISTINCT (match_id, season, inning, batting_team, pair)) FROM enriched
    UNION ALL SELECT 'gold', 'venue_stats', count(DISTINCT (venue, city, inning)) FROM enriched
    UNION ALL SELECT 'gold', 'phase_stats',
        count(DISTINCT (match_id, season, inning, batting_team, bowling_team, phase)) FROM enriched
), published_widths (table_name, column_count) AS (
    VALUES ('matches', 22), ('deliveries', 20), ('match_summary', 24), ('batting_scorecard', 18),
           ('bowling_scorecard', 18), ('team_season_stats', 8), ('batter_season_stats', 17),
           ('bowler_season_stats', 16), ('partnership_stats', 10), ('venue_stats', 14),
           ('toss_analysis', 5), ('toss_venue_analysis', 5), ('phase_stats', 14)
)
