-- Enrolments of existing courses per term and role: count, ever accessed, latest access.
WITH e AS (SELECT DISTINCT pk1, crsmain_pk1, role, last_access_date FROM course_users)
SELECT CASE WHEN regexp_full_match(split_part(cm.course_id, '-', 1), '1[0-9]{2}[1478]') THEN split_part(cm.course_id, '-', 1) END AS term,
       e.role,
       count(*) AS enrolments,
       count(e.last_access_date) AS accessed,
       max(e.last_access_date) AS last_access
FROM e JOIN course_main cm ON cm.pk1 = e.crsmain_pk1
GROUP BY ALL
