SELECT pickup_year, pickup_month, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(count(*) AS BIGINT) AS trips,
       ((200 * sum(passenger_count) + count(passenger_count))
        // (2 * count(passenger_count))) / 100.0 AS average_passenger_count
FROM silver
GROUP BY 1, 2, 3
