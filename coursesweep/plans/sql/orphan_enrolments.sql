-- Enrolments whose course or user does not exist.
SELECT e.pk1 AS enrolment_pk1, e.crsmain_pk1, e.users_pk1, e.role,
       CASE WHEN NOT EXISTS (SELECT 1 FROM course_main c WHERE c.pk1 = e.crsmain_pk1)
             AND NOT EXISTS (SELECT 1 FROM users u WHERE u.pk1 = e.users_pk1) THEN 'both'
            WHEN NOT EXISTS (SELECT 1 FROM course_main c WHERE c.pk1 = e.crsmain_pk1) THEN 'course'
            ELSE 'user' END AS missing
FROM (SELECT DISTINCT pk1, crsmain_pk1, users_pk1, role FROM course_users) e
WHERE NOT EXISTS (SELECT 1 FROM course_main c WHERE c.pk1 = e.crsmain_pk1)
   OR NOT EXISTS (SELECT 1 FROM users u WHERE u.pk1 = e.users_pk1)
