SELECT b.event_id, t.event_id AS toss_event_id,
       make_timestamp(epoch_us(b.event_time)) AS event_time, b.match_id, b.inning, b.over, b.ball,
       b.total_runs, t.season, t.venue, t.toss_winner
FROM (SELECT DISTINCT * FROM ball_feed WHERE op = 'new') b
LEFT JOIN (SELECT DISTINCT * FROM match_feed WHERE op = 'toss') t
    ON t.id = b.match_id AND b.event_time BETWEEN t.event_time AND t.event_time + INTERVAL 8 HOURS
