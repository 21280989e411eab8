-- Direct children of /internal/courses with their stored size and type when known.
SELECT u.file_id, u.file_name, u.full_path, f.file_size, f.mime_type
FROM xyf_urls u LEFT JOIN xyf_files f ON f.file_id = u.file_id
WHERE u.parent_id = (SELECT file_id FROM xyf_urls WHERE full_path = '/internal/courses')
