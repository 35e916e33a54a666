WITH records AS (
    SELECT id AS match_id, sum(n) AS n, count(*) AS versions
    FROM (SELECT *, count(*) AS n FROM bronze_matches GROUP BY ALL) GROUP BY id
), balls AS (
    SELECT match_id, count(*) AS n FROM bronze_deliveries GROUP BY ALL
)
SELECT match_id, coalesce(records.n, 0)::BIGINT AS match_rows,
       coalesce(versions, 0) AS match_versions, coalesce(balls.n, 0) AS ball_rows,
       CASE WHEN match_rows = 0 THEN 'no_match' WHEN match_versions > 1 THEN 'conflicting'
            WHEN match_rows > 1 THEN 'repeated' WHEN ball_rows = 0 THEN 'no_balls'
            ELSE 'ok' END AS status
FROM records FULL JOIN balls USING (match_id)
WHERE match_id IS NOT NULL
