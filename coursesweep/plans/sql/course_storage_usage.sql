-- Per course: distinct live files below /courses/<course_id>/, their bytes, and the media part.
WITH placed AS (
    SELECT cm.pk1 AS course_pk1, u.file_id,
           bool_or(regexp_matches(u.file_name, '^.+\.(aiff|wav|flac|m4a|wma|mp3|aac|ra|rm|aup|mid|3gp|avi|flv|m1v|m2v|fla|m4v|mkv|mov|mpeg|mpg|swf|wmv)$', 'i')) AS media
    FROM course_main cm JOIN xyf_urls u ON starts_with(u.full_path, '/courses/' || cm.course_id || '/')
    GROUP BY cm.pk1, u.file_id
), live AS (
    SELECT p.course_pk1, p.media, f.file_size
    FROM placed p JOIN xyf_files f ON f.file_id = p.file_id
    WHERE f.mime_type IS NOT NULL AND f.mime_type <> 'trash'
)
SELECT cm.course_id,
       count(l.course_pk1) AS files,
       coalesce(sum(l.file_size), 0) AS bytes,
       count(l.course_pk1) FILTER (WHERE l.media) AS media_files,
       coalesce(sum(l.file_size) FILTER (WHERE l.media), 0) AS media_bytes
FROM course_main cm LEFT JOIN live l ON l.course_pk1 = cm.pk1
GROUP BY cm.pk1, cm.course_id
