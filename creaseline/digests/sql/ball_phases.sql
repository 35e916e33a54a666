SELECT match_id, inning, "over", ball,
       CASE WHEN "over" <= 6 THEN 'Powerplay' WHEN "over" <= 15 THEN 'Middle'
            ELSE 'Death' END AS phase
FROM bronze_deliveries
