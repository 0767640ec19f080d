SELECT table_name, CAST(count(*) AS BIGINT) AS rows FROM raw GROUP BY table_name
