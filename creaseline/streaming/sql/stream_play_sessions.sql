WITH balls AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(event_time)) AS bowled
    FROM ball_feed WHERE op = 'new'
), marked AS (
    SELECT *, bowled > lag(bowled) OVER (PARTITION BY match_id ORDER BY bowled)
                       + INTERVAL 10 MINUTES AS resumed
    FROM balls
)
SELECT match_id, min(bowled) AS session_start, max(bowled) AS session_end, count(*) AS balls,
       coalesce(sum(total_runs), 0)::BIGINT AS runs, coalesce(sum(is_wicket), 0)::BIGINT AS wickets
FROM (SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY match_id ORDER BY bowled) AS pauses
      FROM marked)
GROUP BY match_id, pauses
