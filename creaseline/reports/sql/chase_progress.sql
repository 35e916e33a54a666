SELECT *, 6 * runs_needed / nullif(balls_left, 0) AS required_rate
FROM (SELECT DISTINCT match_id, "over", ball, (sum(total_runs) OVER so_far)::BIGINT AS score,
             (sum(is_wicket) OVER so_far)::BIGINT AS wickets_down,
             greatest(chase_target - sum(total_runs) OVER so_far, 0)::BIGINT AS runs_needed,
             greatest(chase_balls - count(*) FILTER (legal) OVER so_far, 0) AS balls_left
      FROM distinct_balls JOIN unique_matches ON match_id = id
      WHERE inning = 2 AND chase_target IS NOT NULL AND chase_balls IS NOT NULL
      WINDOW so_far AS (PARTITION BY match_id ORDER BY "over", ball))
