SELECT match_id, window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS balls,
       coalesce(sum(total_runs), 0)::BIGINT AS runs, coalesce(sum(is_wicket), 0)::BIGINT AS wickets,
       count(*) FILTER (batsman_runs >= 4) AS boundaries
FROM (SELECT *, unnest([slot, slot - INTERVAL 5 MINUTES]) AS window_start
      FROM (SELECT DISTINCT *,
                   time_bucket(INTERVAL 5 MINUTES, make_timestamp(epoch_us(event_time))) AS slot
            FROM ball_feed WHERE op = 'new'))
GROUP BY match_id, window_start
