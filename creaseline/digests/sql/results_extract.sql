SELECT id::VARCHAR AS id, date::VARCHAR AS date, winner,
       try_cast(trunc(result_margin) AS INTEGER) AS result_margin
FROM silver_matches
