SELECT array_to_string(dq_failures, ',') AS reasons,
       CAST(len(dq_failures) AS INTEGER) AS reason_count,
       CAST(count(*) AS BIGINT) AS rows
FROM labelled
WHERE dq_status = 'FAIL'
GROUP BY 1, 2
