-- Course ids of a valid term not followed by A-Z, and instructors whose id does not start a-z.
SELECT 'course' AS kind, course_id AS id, substr(course_id, 1, 4) AS term
FROM course_main
WHERE regexp_matches(course_id, '^1[0-9]{2}[1478]-INST00-')
  AND NOT regexp_matches(course_id, '^1[0-9]{2}[1478]-INST00-[A-Z]')
UNION ALL
SELECT DISTINCT 'instructor', u.user_id, NULL
FROM course_users cu
JOIN users u ON u.pk1 = cu.users_pk1
WHERE cu.role = 'P'
  AND cu.crsmain_pk1 IN (SELECT pk1 FROM course_main)
  AND NOT regexp_matches(u.user_id, '^[a-z]')
