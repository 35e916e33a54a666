SELECT season, (chase_target // 20 * 20)::INTEGER AS band_start, count(*) AS chases,
       count(*) FILTER (result = 'wickets') AS won, count(*) FILTER (result = 'tie') AS tied,
       100 * won / chases AS success_pct
FROM unique_matches WHERE result IN ('runs', 'wickets', 'tie') AND chase_target IS NOT NULL
GROUP BY 1, 2
