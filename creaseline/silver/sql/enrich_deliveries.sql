SELECT * EXCLUDE (phase, pair) FROM enriched
