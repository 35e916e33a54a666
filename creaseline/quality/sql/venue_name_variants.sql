WITH spellings AS (
    SELECT venue, count(*) AS match_rows,
           trim(regexp_replace(replace(lower(split_part(venue, ',', 1)), '.', ''), ' +', ' ', 'g'),
                ' ') AS venue_key
    FROM bronze_matches WHERE venue IS NOT NULL GROUP BY venue
)
SELECT venue, venue_key,
       first_value(venue) OVER (same_key ORDER BY match_rows DESC, venue) AS canonical_venue,
       match_rows, count(*) OVER same_key AS spellings
FROM spellings WINDOW same_key AS (PARTITION BY venue_key)
