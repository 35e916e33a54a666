WITH split AS (
    SELECT line_id,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)*') AS well_quoted,
           [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS fields
    FROM delivery_file_lines
    WHERE line NOT IN ('', 'match_id,inning,batting_team,bowling_team,over,ball,batter,bowler,'
                           || 'non_striker,batsman_runs,extra_runs,total_runs,extras_type,'
                           || 'is_wicket,player_dismissed,dismissal_kind,fielder')
), checked AS (
    SELECT line_id,
           CASE WHEN well_quoted AND len(fields) = 17 AND list_bool_and([
                    fields[i] IS NULL
                    OR regexp_full_match(fields[i], '[+-]?[0-9]+')
                       AND try_cast(fields[i] AS BIGINT) IS NOT NULL
                       AND (i = 1 OR try_cast(fields[i] AS INTEGER) IS NOT NULL)
                    FOR i IN [1, 2, 5, 6, 10, 11, 12, 14]])
                THEN fields END AS f
    FROM split
)
SELECT line_id, if(f IS NULL, 'rejected', 'loaded') AS status, f[1]::BIGINT AS match_id,
       f[2]::INTEGER AS inning, f[3] AS batting_team, f[4] AS bowling_team, f[5]::INTEGER AS "over",
       f[6]::INTEGER AS ball, f[7] AS batter, f[8] AS bowler, f[9] AS non_striker,
       f[10]::INTEGER AS batsman_runs, f[11]::INTEGER AS extra_runs, f[12]::INTEGER AS total_runs,
       f[13] AS extras_type, f[14]::INTEGER AS is_wicket, f[15] AS player_dismissed,
       f[16] AS dismissal_kind, f[17] AS fielder
FROM checked
