SELECT run_id, CAST(count(*) AS BIGINT) AS requested,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failed,
       count(*) > 0 AND count(*) FILTER (WHERE ok) = 0 AS raises
FROM (SELECT run_id, file_name, bool_or(lower(trim(outcome)) IN ('fetched', 'skipped')) AS ok
      FROM fetch_attempts GROUP BY run_id, file_name)
GROUP BY run_id
