WITH charged AS (
    SELECT *, batsman_runs + if(legal, 0, extra_runs) AS charge
    FROM distinct_balls WHERE bowler IS NOT NULL
), marked AS (
    SELECT *, count(*) FILTER (legal) OVER own >= 6 AND sum(charge) OVER own = 0 AS in_maiden
    FROM charged WINDOW own AS (PARTITION BY match_id, inning, bowler, "over")
)
SELECT match_id, inning, bowler, count(*) FILTER (legal) AS legal_balls,
       (legal_balls // 6) || '.' || (legal_balls % 6) AS overs,
       sum(charge)::BIGINT AS runs_conceded, count(*) FILTER (legal AND charge = 0) AS dots,
       count(DISTINCT "over") FILTER (in_maiden) AS maidens,
       count(*) FILTER (is_wicket = 1 AND credited) AS wickets,
       6 * runs_conceded / nullif(legal_balls, 0) AS economy
FROM marked GROUP BY match_id, inning, bowler
