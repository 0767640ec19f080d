SELECT * FROM silver WHERE pickup_year = 2023 AND pickup_month = 5
