WITH states AS (
    SELECT DISTINCT *, op = 'delete' AS is_deleted,
           [(op = 'delete')::VARCHAR, season, city, date, match_type, player_of_match, venue, team1,
            team2, toss_winner, toss_decision, winner, result, result_margin, target_runs,
            target_overs, super_over, method, umpire1, umpire2] AS state
    FROM match_feed
), changes AS (
    SELECT *, make_timestamp(epoch_us(event_time)) AS valid_from FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY event_time, event_id)
)
SELECT id, (row_number() OVER timeline)::INTEGER AS version, event_id, valid_from,
       lead(valid_from) OVER timeline AS valid_to, is_deleted, venue, winner, result, result_margin
FROM changes WINDOW timeline AS (PARTITION BY id ORDER BY event_time, event_id)
