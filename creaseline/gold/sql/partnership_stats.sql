SELECT *,
       round((partnership_runs / nullif(balls, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS partnership_sr
FROM (SELECT match_id, season, inning, batting_team, pair,
             sum(batsman_runs)::BIGINT AS partnership_runs, count(ball) AS balls,
             sum(is_four)::BIGINT AS fours, sum(is_six)::BIGINT AS sixes
      FROM enriched GROUP BY ALL)
