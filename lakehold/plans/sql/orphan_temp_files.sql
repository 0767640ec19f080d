SELECT t.zone, t.path, t.size_bytes, t.modified_at,
       EXISTS (SELECT 1 FROM objects o WHERE o.bare_path = t.zone || substr(t.name, 6)) AS has_final
FROM objects t
WHERE NOT t.is_dir AND starts_with(t.name, 'temp_')
