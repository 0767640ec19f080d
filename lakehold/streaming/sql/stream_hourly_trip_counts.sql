SELECT date_trunc('hour', pickup_datetime) AS window_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS trips
FROM silver
GROUP BY 1, 2
