SELECT pickup_year, pickup_month, CAST(count(*) AS BIGINT) AS rows,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM silver
WHERE pickup_year * 12 + pickup_month < 2023 * 12 + 1
   OR pickup_year * 12 + pickup_month > 2023 * 12 + 5
GROUP BY pickup_year, pickup_month
