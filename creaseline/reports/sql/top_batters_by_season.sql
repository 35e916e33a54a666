SELECT season, batter,
       (rank() OVER (PARTITION BY season ORDER BY runs_scored DESC))::INTEGER AS position,
       runs_scored, balls_faced, matches,
       round((runs_scored / nullif(balls_faced, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS strike_rate
FROM (SELECT season, batter, coalesce(sum(batsman_runs), 0)::BIGINT AS runs_scored,
             count(ball) AS balls_faced, count(DISTINCT match_id) AS matches
      FROM season_balls WHERE season IS NOT NULL AND batter IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
