WITH trips AS (
    SELECT *, count(*) AS times
    FROM (SELECT * FROM tripdata_2023_01 UNION ALL BY NAME SELECT * FROM tripdata_2023_02
          UNION ALL BY NAME SELECT * FROM tripdata_2023_03 UNION ALL BY NAME SELECT * FROM tripdata_2023_04
          UNION ALL BY NAME SELECT * FROM tripdata_2023_05)
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) <= 86400
      AND coalesce(total_amount > 0, true) AND coalesce(trunc(passenger_count) > 0, true)
    GROUP BY ALL
)
SELECT year(tpep_pickup_datetime)::INTEGER AS pickup_year, month(tpep_pickup_datetime)::INTEGER AS pickup_month,
       sum(times)::BIGINT AS rows, count(*) AS trips,
       coalesce(sum(total_amount * (times - 1)), 0) AS repeated_amount,
       sum(total_amount * times) / sum(times) FILTER (total_amount IS NOT NULL) AS average_as_delivered,
       avg(total_amount) AS average_once
FROM trips GROUP BY pickup_year, pickup_month
