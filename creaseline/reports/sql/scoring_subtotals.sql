SELECT CASE grouping(season, venue, phase) WHEN 0 THEN 'phase' WHEN 1 THEN 'venue'
            WHEN 3 THEN 'season' ELSE 'all' END AS level,
       season, venue, phase, count(DISTINCT match_id) AS matches, count(ball) AS balls,
       coalesce(sum(total_runs), 0)::BIGINT AS runs, coalesce(sum(is_wicket), 0)::BIGINT AS wickets,
       6 * runs / nullif(balls, 0) AS run_rate
FROM enriched GROUP BY ROLLUP (season, venue, phase) HAVING count(*) > 0
