WITH totals AS (
    SELECT season, batter, batting_team, count(DISTINCT match_id) AS matches,
           count(ball) AS balls_faced, sum(batsman_runs)::BIGINT AS runs_scored,
           max(batsman_runs) AS highest_score_ball, sum(is_four)::BIGINT AS fours,
           sum(is_six)::BIGINT AS sixes, sum(is_boundary)::BIGINT AS boundaries,
           count(*) FILTER (player_dismissed = batter) AS dismissals
    FROM enriched GROUP BY ALL
), milestones AS (
    SELECT season, batter, max(score)::BIGINT AS highest_score,
           count(*) FILTER (score BETWEEN 50 AND 99) AS fifties,
           count(*) FILTER (score >= 100) AS hundreds,
           count(*) FILTER (score = 0 AND outs = 1) AS ducks
    FROM (SELECT season, batter, sum(batsman_runs) AS score,
                 count(*) FILTER (player_dismissed = batter) AS outs
          FROM enriched GROUP BY match_id, season, inning, batting_team, batter)
    GROUP BY ALL
)
SELECT totals.*,
       round((runs_scored / greatest(dismissals, 1))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS batting_avg,
       round((runs_scored / nullif(balls_faced, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS strike_rate,
       highest_score, fifties, hundreds, ducks
FROM totals LEFT JOIN milestones USING (season, batter)
