-- Existing courses directly in a domain with an ENROLLMENT-MANAGER, with how many such domains.
SELECT cm.course_id, cm.course_name, count(DISTINCT dc.domain_pk1) AS domains
FROM course_main cm
JOIN domain_course_coll dc ON dc.course_main_pk1 = cm.pk1
WHERE dc.domain_pk1 IN (SELECT domain_pk1 FROM domain_admin WHERE system_role = 'ENROLLMENT-MANAGER')
GROUP BY cm.pk1, cm.course_id, cm.course_name
