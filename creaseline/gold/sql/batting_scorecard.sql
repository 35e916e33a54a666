WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY match_id, season, inning, batting_team, batter
        ORDER BY "over" NULLS FIRST, ball NULLS FIRST, dismissal_kind, fielder, bowler NULLS FIRST
    ) AS nth
    FROM enriched
), innings AS (
    SELECT match_id, season, inning, batting_team, batter,
           sum(batsman_runs)::BIGINT AS runs_scored, count(ball) AS balls_faced,
           sum(is_four)::BIGINT AS fours, sum(is_six)::BIGINT AS sixes,
           sum(is_boundary)::BIGINT AS boundaries,
           count(*) FILTER (player_dismissed = batter) AS got_out,
           max(dismissal_kind) FILTER (nth = 1) AS dismissal_kind,
           max(fielder) FILTER (nth = 1) AS fielder,
           max(bowler) FILTER (nth = 1) AS dismissed_by
    FROM numbered GROUP BY ALL
)
SELECT *,
       round((runs_scored / nullif(balls_faced, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS strike_rate,
       if(runs_scored BETWEEN 50 AND 99, 1, 0) AS is_fifty,
       if(runs_scored >= 100, 1, 0) AS is_hundred,
       if(runs_scored = 0 AND got_out = 1, 1, 0) AS is_duck
FROM innings
