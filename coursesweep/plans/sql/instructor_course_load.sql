-- Distinct courses taught per instructor and valid term code (null when the prefix is not a term).
WITH pairs AS (
    SELECT DISTINCT cm.pk1 AS course_pk1, cm.course_id, u.user_id
    FROM course_users cu JOIN course_main cm ON cm.pk1 = cu.crsmain_pk1 JOIN users u ON u.pk1 = cu.users_pk1
    WHERE cu.role = 'P'
)
SELECT user_id,
       CASE WHEN regexp_full_match(split_part(course_id, '-', 1), '1[0-9]{2}[1478]') THEN split_part(course_id, '-', 1) END AS term,
       count(DISTINCT course_pk1) AS courses
FROM pairs
GROUP BY ALL
