-- Charges of passing trips in whole cents, per pickup month.
WITH amounts AS (
SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
       CAST(passenger_count AS DOUBLE) AS passengers, total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
FROM tripdata_2023_01
 UNION ALL SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
       CAST(passenger_count AS DOUBLE) AS passengers, total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
FROM tripdata_2023_02
 UNION ALL SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
       CAST(passenger_count AS DOUBLE) AS passengers, total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
FROM tripdata_2023_03
 UNION ALL SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
       CAST(passenger_count AS DOUBLE) AS passengers, total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
FROM tripdata_2023_04
 UNION ALL SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
       CAST(passenger_count AS DOUBLE) AS passengers, total_amount, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
FROM tripdata_2023_05
),
cents AS (
    SELECT year(pickup)::INTEGER AS pickup_year, month(pickup)::INTEGER AS pickup_month,
           coalesce(round(total_amount, 2)::DECIMAL(20,2), 0) AS total,
           coalesce(round(fare_amount, 2)::DECIMAL(20,2), 0) AS fare_amount,
           coalesce(round(extra, 2)::DECIMAL(20,2), 0) AS extra,
           coalesce(round(mta_tax, 2)::DECIMAL(20,2), 0) AS mta_tax,
           coalesce(round(tip_amount, 2)::DECIMAL(20,2), 0) AS tip_amount,
           coalesce(round(tolls_amount, 2)::DECIMAL(20,2), 0) AS tolls_amount,
           coalesce(round(improvement_surcharge, 2)::DECIMAL(20,2), 0) AS improvement_surcharge,
           coalesce(round(congestion_surcharge, 2)::DECIMAL(20,2), 0) AS congestion_surcharge,
           coalesce(round(airport_fee, 2)::DECIMAL(20,2), 0) AS airport_fee
    FROM amounts
    WHERE pickup IS NOT NULL AND dropoff > pickup AND date_diff('second', pickup, dropoff) <= 86400
      AND coalesce(total_amount > 0, true) AND coalesce(trunc(passengers) > 0, true)
),
charged AS (
    SELECT *, total - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge + congestion_surcharge + airport_fee) AS unexplained FROM cents
),
listed AS (
    UNPIVOT (SELECT * EXCLUDE (total) FROM charged)
    ON fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, unexplained INTO NAME charge VALUE amount
)
SELECT pickup_year, pickup_month, charge, sum(amount)::DECIMAL(20,2) AS amount,
       count(*) FILTER (amount <> 0) AS trips
FROM listed GROUP BY ALL
