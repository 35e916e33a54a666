SELECT count(*) AS balls FROM bronze_deliveries
