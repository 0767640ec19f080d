SELECT run_id, first_started_at, last_finished_at, wall_seconds, files_fetched, bytes_fetched,
       CASE WHEN wall_seconds = 0 THEN NULL ELSE bytes_fetched / wall_seconds END
           AS bytes_per_second
FROM (SELECT run_id,
             min(started_at) AS first_started_at,
             max(finished_at) AS last_finished_at,
             date_diff('microsecond', min(started_at), max(finished_at)) / 1000000.0
                 AS wall_seconds,
             CAST(count(DISTINCT file_name) FILTER (WHERE lower(trim(outcome)) = 'fetched')
                  AS BIGINT) AS files_fetched,
             CAST(sum(bytes_written) FILTER (WHERE lower(trim(outcome)) = 'fetched') AS BIGINT)
                 AS bytes_fetched
      FROM (SELECT DISTINCT * FROM fetch_attempts)
      GROUP BY run_id)
