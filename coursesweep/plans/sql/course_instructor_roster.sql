-- Each course's instructors (role P) with contact details, one row per course and user.
SELECT cm.course_id, cm.course_name, u.user_id, u.firstname, u.lastname, u.email,
       bool_or(cu.available_ind = 'Y') AS enrolment_available
FROM course_users cu
JOIN course_main cm ON cm.pk1 = cu.crsmain_pk1
JOIN users u ON u.pk1 = cu.users_pk1
WHERE cu.role = 'P'
GROUP BY cm.pk1, u.pk1, cm.course_id, cm.course_name, u.user_id, u.firstname, u.lastname, u.email
