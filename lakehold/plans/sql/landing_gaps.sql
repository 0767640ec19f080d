SELECT zone, source, CAST(y AS INTEGER) AS year,
       CAST(count(DISTINCT m) AS INTEGER) AS months_present,
       CAST(min(m) AS INTEGER) AS first_month, CAST(max(m) AS INTEGER) AS last_month,
       CAST(max(m) - min(m) + 1 - count(DISTINCT m) AS INTEGER) AS missing_between
FROM (SELECT zone,
             regexp_extract(name, '^(yellow_tripdata|green_tripdata|fhv_tripdata|fhvhv_tripdata)_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 1) AS source,
             CAST(regexp_extract(name, '^(yellow_tripdata|green_tripdata|fhv_tripdata|fhvhv_tripdata)_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 2) AS VARCHAR) AS y,
             TRY_CAST(regexp_extract(name, '^(yellow_tripdata|green_tripdata|fhv_tripdata|fhvhv_tripdata)_([0-9]{4})-(0[1-9]|1[0-2])\.parquet$', 3) AS INTEGER) AS m
      FROM objects
      WHERE NOT is_dir AND size_bytes > 0)
WHERE source <> ''
GROUP BY zone, source, y
