SELECT CAST(vendorid AS BIGINT) AS vendorid,
       tpep_pickup_datetime AS tpep_pickup_datetime,
       tpep_dropoff_datetime AS tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count,
       trip_distance AS trip_distance, ratecodeid AS ratecodeid,
       store_and_fwd_flag AS store_and_fwd_flag,
       CAST(pulocationid AS BIGINT) AS pulocationid,
       CAST(dolocationid AS BIGINT) AS dolocationid,
       CAST(payment_type AS BIGINT) AS payment_type,
       fare_amount AS fare_amount, extra AS extra, mta_tax AS mta_tax, tip_amount AS tip_amount,
       tolls_amount AS tolls_amount, improvement_surcharge AS improvement_surcharge,
       total_amount AS total_amount, congestion_surcharge AS congestion_surcharge,
       airport_fee AS airport_fee
FROM (SELECT * FROM tripdata_2023_01 UNION ALL BY NAME SELECT * FROM tripdata_2023_02
      UNION ALL BY NAME SELECT * FROM tripdata_2023_03 UNION ALL BY NAME SELECT * FROM tripdata_2023_04
      UNION ALL BY NAME SELECT * FROM tripdata_2023_05)
