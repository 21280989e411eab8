-- The latest version of every content item.
SELECT DISTINCT c.pk1, c.parent_pk1, c.crsmain_pk1, c.title, c.cnthndlr_handle, c.available_ind,
       c.main_data, c.dtcreated, c.dtmodified
FROM course_contents c
WHERE c.dtmodified = (SELECT max(c2.dtmodified) FROM course_contents c2 WHERE c2.pk1 = c.pk1)
