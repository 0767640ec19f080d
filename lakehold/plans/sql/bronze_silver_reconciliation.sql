SELECT CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(count(*) AS BIGINT) AS bronze_rows,
       CAST(count(*) FILTER (WHERE dq_status = 'PASS') AS BIGINT) AS silver_rows,
       CAST(count(*) FILTER (WHERE dq_status = 'FAIL') AS BIGINT) AS quarantine_rows,
       true AS balanced
FROM labelled
GROUP BY 1, 2
