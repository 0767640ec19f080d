SELECT table_name, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE t >= s AND t < s + INTERVAL 1 MONTH) AS BIGINT) AS in_month,
       CAST(count(*) FILTER (WHERE t < s) AS BIGINT) AS before_month,
       CAST(count(*) FILTER (WHERE t >= s + INTERVAL 1 MONTH) AS BIGINT) AS after_month,
       CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS null_pickup
FROM (SELECT table_name, tpep_pickup_datetime AS t,
             make_timestamp(CAST(substr(table_name, 10, 4) AS BIGINT),
                            CAST(substr(table_name, 15, 2) AS BIGINT), 1, 0, 0, 0) AS s
      FROM raw)
GROUP BY table_name
