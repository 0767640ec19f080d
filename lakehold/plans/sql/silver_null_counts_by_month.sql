SELECT pickup_year, pickup_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS null_passenger_count,
       CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_total_amount,
       CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS null_vendor_id
FROM silver
GROUP BY 1, 2
