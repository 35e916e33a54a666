SELECT season, player, count(DISTINCT match_id) AS matches,
       coalesce(sum(batsman_runs) FILTER (player = batter), 0)::BIGINT AS runs,
       count(*) FILTER (player = bowler AND credited) AS wickets,
       count(*) FILTER (player = fielder AND dismissal_kind = 'caught'
                        OR player = bowler AND dismissal_kind = 'caught and bowled') AS catches,
       count(*) FILTER (player = fielder AND dismissal_kind = 'stumped') AS stumpings,
       count(*) FILTER (player = fielder AND dismissal_kind = 'run out') AS run_outs
FROM (SELECT *, unnest(list_distinct([batter, non_striker, bowler, fielder])) AS player
      FROM season_balls)
WHERE player NOT IN ('', 'NA') GROUP BY season, player
