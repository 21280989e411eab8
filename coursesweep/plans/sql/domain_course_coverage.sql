-- Per domain: placed existing courses, zero-credit ones, and the sorted set of admin roles.
WITH domains AS (
    SELECT domain_pk1 FROM domain_course_coll UNION SELECT domain_pk1 FROM domain_admin
)
SELECT d.domain_pk1,
       (SELECT count(DISTINCT cm.pk1) FROM domain_course_coll dc JOIN course_main cm ON cm.pk1 = dc.course_main_pk1
         WHERE dc.domain_pk1 = d.domain_pk1) AS courses,
       (SELECT count(DISTINCT cm.pk1) FROM domain_course_coll dc JOIN course_main cm ON cm.pk1 = dc.course_main_pk1
         WHERE dc.domain_pk1 = d.domain_pk1 AND cm.course_id LIKE '%.ZERO-CREDIT') AS zero_credit_courses,
       coalesce((SELECT list_sort(list(DISTINCT da.system_role)) FROM domain_admin da WHERE da.domain_pk1 = d.domain_pk1),
                []::VARCHAR[]) AS roles,
       EXISTS (SELECT 1 FROM domain_admin da WHERE da.domain_pk1 = d.domain_pk1
               AND da.system_role = 'ENROLLMENT-MANAGER') AS has_enrollment_manager
FROM domains d
