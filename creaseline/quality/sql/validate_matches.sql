SELECT id, concat_ws(',',
    CASE WHEN id IS NULL THEN 'missing_id' END,
    CASE WHEN count(id) OVER (PARTITION BY id) > 1 THEN 'repeated_id' END,
    CASE WHEN day IS NULL THEN 'bad_date' END,
    CASE WHEN team1 IS NULL OR team2 IS NULL OR team1 = team2 THEN 'bad_teams' END,
    CASE WHEN (toss_winner IN (team1, team2)) IS NOT TRUE
              OR (toss_decision IN ('bat', 'field')) IS NOT TRUE THEN 'bad_toss' END,
    CASE WHEN result IN ('runs', 'wickets') AND (winner IN (team1, team2)) IS NOT TRUE
         THEN 'bad_winner' END,
    CASE WHEN result IN ('runs', 'wickets')
              AND (margin IS NULL OR margin < 1 OR result = 'wickets' AND margin > 10)
         THEN 'bad_margin' END) AS failed_rules
FROM read_matches
QUALIFY failed_rules <> ''
