SELECT nullif(season, '') AS season, count(*) AS row_count, count(DISTINCT match_id) AS matches,
       coalesce(sum(total_runs), 0)::BIGINT AS total_runs
FROM enriched GROUP BY 1
