SELECT match_id, inning, "over", ball, extras_type, player_dismissed, dismissal_kind, fielder
FROM silver_deliveries
