SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       ((200 * sum(passenger_count) + count(passenger_count))
        // (2 * count(passenger_count))) / 100.0 AS average_passenger_count
FROM silver
WHERE pickup_year = 2023 AND pickup_month = 5
GROUP BY 1
ORDER BY 1
