-- Course-folder paths, distinct files and their stored bytes per lower-cased file extension.
WITH p AS (
    SELECT u.file_id,
           CASE WHEN regexp_matches(rtrim_ws, '^(.|\n)+\.[^.]+$') THEN lower(regexp_extract(rtrim_ws, '\.([^.]+)$', 1)) END AS ext
    FROM (SELECT file_id, full_path,
                 regexp_replace(file_name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '') AS rtrim_ws
          FROM xyf_urls) u
    WHERE u.full_path LIKE '/courses/%'
)
SELECT ext, count(*) AS paths, count(DISTINCT file_id) AS files,
       coalesce((SELECT sum(f.file_size) FROM xyf_files f WHERE f.file_id IN (
           SELECT p2.file_id FROM p p2 WHERE p2.ext IS NOT DISTINCT FROM p.ext)), 0) AS bytes
FROM p
GROUP BY ext
