SELECT match_id, inning, coalesce(sum(total_runs) OVER innings, 0)::BIGINT AS runs,
       coalesce(sum(is_wicket) OVER innings, 0)::BIGINT AS wickets,
       count(*) FILTER (coalesce(extras_type, '') NOT IN ('wides', 'noballs')) OVER innings
           AS legal_balls,
       "over" AS last_over, ball AS last_ball, batting_team, batter, bowler,
       6 * runs / nullif(legal_balls, 0) AS run_rate
FROM latest_ball_messages WHERE op <> 'delete'
WINDOW innings AS (PARTITION BY match_id, inning)
QUALIFY row_number() OVER (innings ORDER BY "over" DESC, ball DESC) = 1
