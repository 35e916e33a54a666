WITH split AS (
    SELECT line_id,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)*') AS well_quoted,
           [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
    FROM match_file_lines
    WHERE line NOT IN ('', 'id,season,city,date,match_type,player_of_match,venue,team1,team2,'
                           || 'toss_winner,toss_decision,winner,result,result_margin,target_runs,'
                           || 'target_overs,super_over,method,umpire1,umpire2')
), checked AS (
    SELECT line_id,
           CASE WHEN well_quoted AND len(fields) = 20
                     AND (fields[1] IS NULL OR regexp_full_match(fields[1], '[+-]?[0-9]+')
                                               AND try_cast(fields[1] AS BIGINT) IS NOT NULL)
                THEN fields END AS f
    FROM split
)
SELECT line_id, if(f IS NULL, 'rejected', 'loaded') AS status, f[1]::BIGINT AS id, f[2] AS season,
       f[3] AS city, f[4] AS date, f[5] AS match_type, f[6] AS player_of_match, f[7] AS venue,
       f[8] AS team1, f[9] AS team2, f[10] AS toss_winner, f[11] AS toss_decision, f[12] AS winner,
       f[13] AS result, f[14] AS result_margin, f[15] AS target_runs, f[16] AS target_overs,
       f[17] AS super_over, f[18] AS method, f[19] AS umpire1, f[20] AS umpire2
FROM checked
