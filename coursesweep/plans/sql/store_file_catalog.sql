-- Every store path with its stored object's size, type and size in MB.
SELECT u.full_path, u.file_id, u.file_name, u.parent_id, f.file_size, f.mime_type,
       ((f.file_size + 50000) // 100000) / 10.0 AS size_mb
FROM xyf_urls u JOIN xyf_files f ON f.file_id = u.file_id
