SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       reason, CAST(count(*) AS BIGINT) AS violations
FROM (SELECT pickup_datetime, unnest(dq_failures) AS reason FROM labelled)
GROUP BY 1, 2, 3
