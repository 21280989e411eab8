-- Courses per id prefix and kind, with whether the prefix is a valid term code.
SELECT split_part(course_id, '-', 1) AS prefix,
       regexp_full_match(split_part(course_id, '-', 1), '1[0-9]{2}[1478]') AS valid,
       CASE WHEN course_id LIKE '%.INST-SIS' THEN 'sis'
            WHEN course_id LIKE '%.CONTENT' THEN 'content'
            WHEN course_id LIKE '%.ZERO-CREDIT' THEN 'zero_credit'
            ELSE 'plain' END AS kind,
       count(*) AS courses
FROM course_main
GROUP BY ALL
