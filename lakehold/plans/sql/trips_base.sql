-- Raw, conformed, checked and clean trips over the five monthly trip tables.
WITH raw AS (
    SELECT 'tripdata_2023_01' AS table_name, CAST(vendorid AS BIGINT) AS vendorid,
           tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, ratecodeid,
           CAST(pulocationid AS BIGINT) AS pulocationid, CAST(dolocationid AS BIGINT) AS dolocationid,
           CAST(payment_type AS BIGINT) AS payment_type, total_amount
    FROM tripdata_2023_01
    UNION ALL
    SELECT 'tripdata_2023_02', CAST(vendorid AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE), trip_distance, ratecodeid, CAST(pulocationid AS BIGINT),
           CAST(dolocationid AS BIGINT), CAST(payment_type AS BIGINT), total_amount
    FROM tripdata_2023_02
    UNION ALL
    SELECT 'tripdata_2023_03', CAST(vendorid AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE), trip_distance, ratecodeid, CAST(pulocationid AS BIGINT),
           CAST(dolocationid AS BIGINT), CAST(payment_type AS BIGINT), total_amount
    FROM tripdata_2023_03
    UNION ALL
    SELECT 'tripdata_2023_04', CAST(vendorid AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE), trip_distance, ratecodeid, CAST(pulocationid AS BIGINT),
           CAST(dolocationid AS BIGINT), CAST(payment_type AS BIGINT), total_amount
    FROM tripdata_2023_04
    UNION ALL
    SELECT 'tripdata_2023_05', CAST(vendorid AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE), trip_distance, ratecodeid, CAST(pulocationid AS BIGINT),
           CAST(dolocationid AS BIGINT), CAST(payment_type AS BIGINT), total_amount
    FROM tripdata_2023_05
),
conformed AS (
    SELECT table_name,
           CAST(vendorid AS INTEGER) AS vendor_id,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
           CAST(total_amount AS DOUBLE) AS total_amount,
           pulocationid, dolocationid
    FROM raw
),
checked AS (
    SELECT *,
           list_filter([
               CASE WHEN total_amount <= 0 THEN 'invalid_total_amount' END,
               CASE WHEN passenger_count <= 0 THEN 'invalid_passenger_count' END,
               CASE WHEN pickup_datetime IS NULL THEN 'null_pickup_datetime' END,
               CASE WHEN dropoff_datetime IS NULL THEN 'null_dropoff_datetime' END,
               CASE WHEN dropoff_datetime <= pickup_datetime THEN 'invalid_trip_duration' END,
               CASE WHEN date_diff('second', pickup_datetime, dropoff_datetime) > 86400
                    THEN 'trip_duration_too_long' END
           ], lambda x: x IS NOT NULL) AS dq_failures
    FROM conformed
),
labelled AS (
    SELECT *, CASE WHEN len(dq_failures) = 0 THEN 'PASS' ELSE 'FAIL' END AS dq_status
    FROM checked
),
silver AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount,
           CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
           CAST(year(pickup_datetime) AS INTEGER) AS pickup_year
    FROM labelled
    WHERE dq_status = 'PASS'
)
