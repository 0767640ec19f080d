WITH fetches AS (
    SELECT destination, run_id, bytes_written
    FROM fetch_attempts WHERE lower(trim(outcome)) = 'fetched'
    QUALIFY row_number() OVER (PARTITION BY destination ORDER BY started_at DESC NULLS LAST, attempt_id DESC) = 1
),
objects AS (
    SELECT path, size_bytes FROM landing_objects WHERE NOT is_dir
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC NULLS LAST, size_bytes DESC) = 1
)
SELECT destination, run_id, bytes_written, size_bytes,
       CASE WHEN path IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'empty'
            WHEN bytes_written IS NULL THEN 'unverified' WHEN size_bytes = bytes_written THEN 'complete'
            ELSE 'wrong_size' END AS finding
FROM fetches LEFT JOIN objects ON path = destination
