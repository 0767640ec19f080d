SELECT pickup_year, pickup_month, CAST(count(*) AS BIGINT) AS rows
FROM silver
GROUP BY pickup_year, pickup_month
