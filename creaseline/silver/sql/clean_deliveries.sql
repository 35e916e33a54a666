SELECT * FROM silver_deliveries
