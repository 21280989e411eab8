-- Per course: enrolments, instructors, students, latest access overall and by instructors.
WITH e AS (SELECT DISTINCT pk1, crsmain_pk1, users_pk1, role, last_access_date FROM course_users)
SELECT cm.course_id,
       count(e.pk1) AS enrolments,
       count(DISTINCT CASE WHEN e.role = 'P' THEN e.users_pk1 END) AS instructors,
       count(DISTINCT CASE WHEN e.role = 'S' THEN e.users_pk1 END) AS students,
       max(e.last_access_date) AS last_access,
       max(CASE WHEN e.role = 'P' THEN e.last_access_date END) AS last_instructor_access,
       count(e.pk1) FILTER (WHERE e.last_access_date IS NULL) AS never_accessed
FROM course_main cm LEFT JOIN e ON e.crsmain_pk1 = cm.pk1
GROUP BY cm.pk1, cm.course_id
