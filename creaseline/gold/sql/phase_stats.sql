SELECT *, round((runs / (nullif(balls, 0) / 6))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS run_rate
FROM (SELECT match_id, season, inning, batting_team, bowling_team, phase, count(ball) AS balls,
             sum(total_runs)::BIGINT AS runs, sum(batsman_runs)::BIGINT AS batting_runs,
             sum(extra_runs)::BIGINT AS extras, sum(is_wicket)::BIGINT AS wickets,
             sum(is_four)::BIGINT AS fours, sum(is_six)::BIGINT AS sixes
      FROM enriched GROUP BY ALL)
