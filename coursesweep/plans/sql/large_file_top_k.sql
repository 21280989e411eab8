-- Per valid term, the 100 largest live files below /courses/<term>-INST00-.
WITH candidate AS (
    SELECT substr(u.full_path, 10, 4) AS term, u.full_path, f.file_size, f.mime_type
    FROM xyf_urls u JOIN xyf_files f ON f.file_id = u.file_id
    WHERE regexp_matches(u.full_path, '^/courses/1[0-9]{2}[1478]-INST00-')
      AND f.file_size IS NOT NULL AND f.mime_type IS NOT NULL AND f.mime_type <> 'trash'
), ranked AS (
    SELECT term, row_number() OVER (PARTITION BY term ORDER BY file_size DESC, full_path ASC)::INTEGER AS rank,
           full_path, file_size, mime_type
    FROM candidate
)
SELECT * FROM ranked WHERE rank <= 100
