-- Rounded half up in whole cents, which matches rounding the double mean for these amounts.
SELECT pickup_year, pickup_month,
       ((2 * sum(c) + count(c)) // (2 * count(c))) / 100.0 AS average_total_amount
FROM (SELECT pickup_year, pickup_month, CAST(round(total_amount * 100) AS BIGINT) AS c FROM silver)
GROUP BY pickup_year, pickup_month
ORDER BY pickup_year, pickup_month
