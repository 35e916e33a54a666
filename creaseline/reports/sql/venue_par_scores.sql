SELECT venue, count(*) AS matches, quantile_cont(runs, 0.25) AS lower_quartile,
       quantile_cont(runs, 0.5) AS median, quantile_cont(runs, 0.75) AS upper_quartile,
       max(runs) AS highest, min(runs) FILTER (result = 'runs') AS lowest_defended
FROM (SELECT id, venue, result, sum(total_runs)::BIGINT AS runs
      FROM distinct_balls JOIN unique_matches ON match_id = id
      WHERE inning = 1 AND venue IS NOT NULL AND result IN ('runs', 'wickets', 'tie') GROUP BY ALL)
GROUP BY venue
