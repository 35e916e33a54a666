SELECT id, season, result_margin, is_super_over FROM silver_matches
