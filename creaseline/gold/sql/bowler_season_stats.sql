WITH totals AS (
    SELECT season, bowler, bowling_team, count(DISTINCT match_id) AS matches,
           count(ball) AS balls_bowled, sum(total_runs)::BIGINT AS runs_conceded,
           sum(is_wicket)::BIGINT AS wickets, count(*) FILTER (extras_type = 'wides') AS wides,
           count(*) FILTER (extras_type = 'noballs') AS no_balls
    FROM enriched GROUP BY ALL
), milestones AS (
    SELECT season, bowler, max(haul)::BIGINT AS best_bowling_wickets,
           count(*) FILTER (haul >= 5) AS five_wicket_hauls,
           count(*) FILTER (haul IN (3, 4)) AS three_wicket_hauls
    FROM (SELECT season, bowler, sum(is_wicket) AS haul
          FROM enriched GROUP BY match_id, season, inning, bowling_team, bowler)
    GROUP BY ALL
)
SELECT totals.*,
       round((balls_bowled / 6)::TEXT::DECIMAL(38, 18), 1)::DOUBLE AS overs_bowled,
       round((runs_conceded / (nullif(balls_bowled, 0) / 6))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS economy_rate,
       round((runs_conceded / if(wickets > 0, wickets, NULL))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS bowling_avg,
       round((balls_bowled / if(wickets > 0, wickets, NULL))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS bowling_sr,
       best_bowling_wickets, five_wicket_hauls, three_wicket_hauls
FROM totals LEFT JOIN milestones USING (season, bowler)
