SELECT id, chase_target AS target_runs, chase_balls AS balls,
       round((chase_target / (nullif(chase_balls, 0) / 6))::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS asking_rate
FROM read_matches
