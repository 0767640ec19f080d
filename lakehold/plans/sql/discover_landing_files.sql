SELECT zone, path, size_bytes FROM objects WHERE NOT is_dir AND path LIKE '%.parquet'
