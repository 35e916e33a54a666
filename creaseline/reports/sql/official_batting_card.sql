WITH appearances AS (
    SELECT match_id, inning, batter AS player, ["over", ball, 0] AS place, batsman_runs, faced
    FROM distinct_balls
    UNION ALL
    SELECT match_id, inning, non_striker, ["over", ball, 1], 0, false FROM distinct_balls
), players AS (
    SELECT match_id, inning, player, min(place) AS arrival, sum(batsman_runs)::BIGINT AS runs,
           count(*) FILTER (faced) AS balls_faced
    FROM appearances WHERE player IS NOT NULL GROUP BY ALL
), dismissals AS (
    SELECT match_id, inning, player_dismissed AS player, dismissal_kind, bowler, credited
    FROM distinct_balls
    QUALIFY 1 = row_number() OVER (PARTITION BY match_id, inning, player_dismissed ORDER BY
        "over" DESC, ball DESC, dismissal_kind DESC NULLS LAST, bowler DESC NULLS LAST)
)
SELECT match_id, inning, player,
       (row_number() OVER (PARTITION BY match_id, inning ORDER BY arrival, player))::INTEGER
           AS position,
       runs, balls_faced, if(credited IS NULL, 'not_out', dismissal_kind) AS how_out,
       if(credited, bowler, NULL) AS dismissed_by
FROM players LEFT JOIN dismissals USING (match_id, inning, player)
