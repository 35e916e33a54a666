SELECT DISTINCT event_id, make_timestamp(epoch_us(event_time)) AS event_time, op, match_id, inning,
       "over", ball, total_runs, sent_at > event_time + INTERVAL 60 SECONDS AS is_late
FROM ball_feed
