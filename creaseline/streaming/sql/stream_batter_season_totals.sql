SELECT *,
       round((runs_scored / nullif(balls_faced, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS strike_rate
FROM (SELECT season, batter, coalesce(sum(batsman_runs), 0)::BIGINT AS runs_scored,
             count(ball) AS balls_faced, count(*) FILTER (batsman_runs = 4) AS fours,
             count(*) FILTER (batsman_runs = 6) AS sixes,
             count(*) FILTER (player_dismissed = batter) AS dismissals
      FROM season_balls GROUP BY ALL)
