-- Items with two or more versions: count, first and last edit, availability or body changes.
WITH v AS (SELECT DISTINCT * FROM course_contents)
SELECT pk1,
       count(DISTINCT dtmodified) AS versions,
       min(dtmodified) AS first_modified,
       max(dtmodified) AS last_modified,
       count(DISTINCT available_ind) > 1 AS availability_changed,
       (count(DISTINCT main_data) + CASE WHEN bool_or(main_data IS NULL) THEN 1 ELSE 0 END) > 1 AS body_changed
FROM v
GROUP BY pk1
HAVING count(DISTINCT dtmodified) >= 2
