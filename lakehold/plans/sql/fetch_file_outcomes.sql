SELECT run_id, file_name,
       CASE WHEN bool_or(o = 'skipped') THEN 'skipped'
            WHEN bool_or(o = 'fetched') THEN 'fetched' ELSE 'failed' END AS final_outcome,
       CAST(max(attempt) AS INTEGER) AS attempts,
       CAST(max(bytes_written) FILTER (WHERE o = 'fetched') AS BIGINT) AS bytes_written,
       arg_max_null(error, attempt) FILTER (WHERE o = 'failed') AS last_error
FROM (SELECT DISTINCT *, lower(trim(outcome)) AS o FROM fetch_attempts)
GROUP BY run_id, file_name
