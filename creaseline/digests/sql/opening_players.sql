SELECT match_id, inning, batter, non_striker, bowler FROM bronze_deliveries
QUALIFY 1 = row_number() OVER (PARTITION BY match_id, inning ORDER BY "over" IS NULL OR ball IS NULL,
    "over" NULLS LAST, ball NULLS LAST, batter NULLS FIRST, non_striker NULLS FIRST, bowler NULLS FIRST)
