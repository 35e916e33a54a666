WITH cells AS (
    SELECT 'bronze_matches' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_matches)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_deliveries', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_deliveries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'bronze_matches' AS table_name, column_name, column_type FROM (DESCRIBE bronze_matches)
    UNION ALL
    SELECT 'bronze_deliveries', column_name, column_type FROM (DESCRIBE bronze_deliveries)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (cell IN ('', 'NA')), 0)::BIGINT AS placeholder_count,
       count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM declared
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name
