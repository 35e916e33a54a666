SELECT season, bowler,
       (rank() OVER (PARTITION BY season ORDER BY wickets DESC, runs_conceded))::INTEGER
           AS position,
       wickets, runs_conceded, balls_bowled,
       round((runs_conceded / (nullif(balls_bowled, 0) / 6))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS economy_rate
FROM (SELECT season, bowler, coalesce(sum(is_wicket), 0)::BIGINT AS wickets,
             coalesce(sum(total_runs), 0)::BIGINT AS runs_conceded, count(ball) AS balls_bowled
      FROM season_balls WHERE season IS NOT NULL AND bowler IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
