SELECT CAST(count(*) AS BIGINT) AS bronze_rows,
       CAST(count(*) FILTER (WHERE dq_status = 'PASS') AS BIGINT) AS silver_rows,
       CAST(count(*) FILTER (WHERE dq_status = 'FAIL') AS BIGINT) AS quarantine_rows
FROM labelled
