SELECT *,
       round((total_runs / nullif(matches_played, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS avg_runs_per_match,
       round((wickets / nullif(matches_played, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS avg_wickets_per_match,
       round((total_runs / (nullif(balls_bowled, 0) / 6))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS run_rate
FROM (SELECT venue, city, inning, count(DISTINCT match_id) AS matches_played,
             sum(total_runs)::BIGINT AS total_runs, sum(batsman_runs)::BIGINT AS batting_runs,
             sum(extra_runs)::BIGINT AS extra_runs, sum(is_wicket)::BIGINT AS wickets,
             sum(is_four)::BIGINT AS fours, sum(is_six)::BIGINT AS sixes,
             count(ball) AS balls_bowled
      FROM enriched GROUP BY ALL)
