-- Courses with no role-P enrolment of an existing user.
SELECT cm.course_id, cm.course_name,
       (SELECT count(DISTINCT cu.pk1) FROM course_users cu WHERE cu.crsmain_pk1 = cm.pk1) AS enrolments
FROM course_main cm
WHERE NOT EXISTS (
    SELECT 1 FROM course_users cu JOIN users u ON u.pk1 = cu.users_pk1
    WHERE cu.crsmain_pk1 = cm.pk1 AND cu.role = 'P'
)
