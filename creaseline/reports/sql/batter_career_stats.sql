WITH careers AS (
    SELECT batter, count(DISTINCT (match_id, inning)) AS innings,
           count(DISTINCT match_id) AS matches, count(DISTINCT batting_team) AS teams,
           coalesce(sum(batsman_runs), 0)::BIGINT AS runs_scored, count(ball) AS balls_faced,
           count(*) FILTER (player_dismissed = batter) AS dismissals
    FROM bronze_deliveries GROUP BY ALL
), milestones AS (
    SELECT batter, max(score)::BIGINT AS highest_score,
           count(*) FILTER (score BETWEEN 50 AND 99) AS fifties,
           count(*) FILTER (score >= 100) AS hundreds
    FROM (SELECT batter, coalesce(sum(batsman_runs), 0) AS score
          FROM bronze_deliveries GROUP BY batter, match_id, inning)
    GROUP BY ALL
)
SELECT *,
       round((runs_scored / greatest(dismissals, 1))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS batting_avg,
       round((runs_scored / nullif(balls_faced, 0) * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS strike_rate
FROM careers JOIN milestones USING (batter)
