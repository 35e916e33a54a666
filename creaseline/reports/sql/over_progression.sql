WITH overs AS (
    SELECT match_id, inning, "over", sum(total_runs)::BIGINT AS runs,
           sum(is_wicket)::BIGINT AS wickets, count(*) FILTER (legal) AS balls
    FROM distinct_balls GROUP BY ALL
), running AS (
    SELECT * EXCLUDE (balls), (sum(runs) OVER so_far)::BIGINT AS score,
           (sum(wickets) OVER so_far)::BIGINT AS wickets_down,
           (sum(balls) OVER so_far)::BIGINT AS legal_balls
    FROM overs WINDOW so_far AS (PARTITION BY match_id, inning ORDER BY "over")
)
SELECT *, 6 * score / nullif(legal_balls, 0) AS run_rate,
       CASE WHEN inning = 2 THEN score - (
           SELECT coalesce(sum(o.runs), 0)::BIGINT FROM overs o
           WHERE o.match_id = r.match_id AND o.inning = 1 AND o.over <= r.over) END AS runs_ahead
FROM running r
