WITH innings AS (
    SELECT match_id, season, inning, bowling_team, bowler, count(ball) AS balls_bowled,
           sum(total_runs)::BIGINT AS runs_conceded, sum(is_wicket)::BIGINT AS wickets,
           count(*) FILTER (extras_type = 'wides') AS wides,
           count(*) FILTER (extras_type = 'noballs') AS no_balls,
           sum(if(extras_type = 'none', total_runs, 0))::BIGINT AS dot_runs,
           count(DISTINCT "over") AS overs_bowled_raw
    FROM enriched GROUP BY ALL
)
SELECT *,
       round((balls_bowled / 6)::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS overs_bowled,
       round((runs_conceded / (nullif(balls_bowled, 0) / 6))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS economy_rate,
       round((runs_conceded / if(wickets > 0, wickets, NULL))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS bowling_avg,
       round((balls_bowled / if(wickets > 0, wickets, NULL))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS bowling_sr,
       if(wickets IN (3, 4), 1, 0) AS is_three_wicket_haul,
       if(wickets >= 5, 1, 0) AS is_five_wicket_haul
FROM innings
