-- Files attached to current items, one row per item and file.
WITH current_item AS (
    SELECT DISTINCT pk1, crsmain_pk1, cnthndlr_handle, available_ind FROM course_contents c
    WHERE c.dtmodified = (SELECT max(c2.dtmodified) FROM course_contents c2 WHERE c2.pk1 = c.pk1)
)
SELECT cm.course_id, ci.pk1 AS item_pk1, ci.cnthndlr_handle AS handler, ci.available_ind,
       f.pk1 AS files_pk1, f.link_name, f.file_size
FROM current_item ci
JOIN (SELECT DISTINCT course_contents_pk1, files_pk1 FROM course_contents_files) ccf ON ccf.course_contents_pk1 = ci.pk1
JOIN files f ON f.pk1 = ccf.files_pk1
LEFT JOIN course_main cm ON cm.pk1 = ci.crsmain_pk1
