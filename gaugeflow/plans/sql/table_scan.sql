-- Every committed row of the Silver table.
SELECT * FROM silver_readings
