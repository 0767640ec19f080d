SELECT table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE dq_status = 'PASS') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE dq_status = 'FAIL') AS BIGINT) AS failed,
       count(*) FILTER (WHERE dq_status = 'PASS') / count(*) AS pass_rate
FROM labelled
GROUP BY table_name
