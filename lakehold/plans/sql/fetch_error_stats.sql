SELECT f.http_status,
       CAST(count(DISTINCT f.attempt_id) AS BIGINT) AS failed_attempts,
       CAST(count(DISTINCT (f.run_id, f.file_name)) AS BIGINT) AS files_affected,
       CAST(count(DISTINCT (f.run_id, f.file_name)) FILTER (WHERE EXISTS (
           SELECT 1 FROM fetch_attempts g
           WHERE g.run_id = f.run_id AND g.file_name = f.file_name
             AND lower(trim(g.outcome)) = 'fetched')) AS BIGINT) AS files_recovered
FROM fetch_attempts f
WHERE lower(trim(f.outcome)) = 'failed'
GROUP BY f.http_status
