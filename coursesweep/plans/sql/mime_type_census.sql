-- Stored objects, bytes and unsized objects per MIME type, null included.
SELECT mime_type, count(*) AS objects, coalesce(sum(file_size), 0) AS bytes,
       count(*) FILTER (WHERE file_size IS NULL) AS unsized
FROM xyf_files
GROUP BY mime_type
