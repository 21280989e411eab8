-- Current items, available items and courses per term code and handler.
WITH current_item AS (
    SELECT DISTINCT pk1, crsmain_pk1, cnthndlr_handle, available_ind FROM course_contents c
    WHERE c.dtmodified = (SELECT max(c2.dtmodified) FROM course_contents c2 WHERE c2.pk1 = c.pk1)
)
SELECT CASE WHEN regexp_full_match(split_part(cm.course_id, '-', 1), '1[0-9]{2}[1478]') THEN split_part(cm.course_id, '-', 1) END AS term,
       ci.cnthndlr_handle AS handler,
       count(*) AS items,
       count(*) FILTER (WHERE ci.available_ind = 'Y') AS available_items,
       count(DISTINCT ci.crsmain_pk1) AS courses
FROM current_item ci LEFT JOIN course_main cm ON cm.pk1 = ci.crsmain_pk1
GROUP BY ALL
