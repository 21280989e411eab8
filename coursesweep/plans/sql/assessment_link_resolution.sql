-- Current test-link items with the assessments they link to and a status for broken links.
WITH current_item AS (
    SELECT DISTINCT pk1, crsmain_pk1, cnthndlr_handle FROM course_contents c
    WHERE c.dtmodified = (SELECT max(c2.dtmodified) FROM course_contents c2 WHERE c2.pk1 = c.pk1)
), test_item AS (
    SELECT pk1, crsmain_pk1 FROM current_item WHERE cnthndlr_handle LIKE 'resource/x-bb-asmt-%-link'
), links AS (
    SELECT DISTINCT course_contents_pk1, link_source_pk1 FROM link WHERE link_source_table = 'COURSE_ASSESSMENT'
)
SELECT t.pk1 AS item_pk1, t.crsmain_pk1 AS item_course_pk1, l.link_source_pk1 AS assessment_pk1,
       a.crsmain_pk1 AS assessment_course_pk1, a.force_completion_ind AS force_completion,
       CASE WHEN l.link_source_pk1 IS NULL THEN 'no_link'
            WHEN a.pk1 IS NULL THEN 'missing_assessment'
            WHEN a.crsmain_pk1 <> t.crsmain_pk1 THEN 'other_course'
            ELSE 'ok' END AS status
FROM test_item t
LEFT JOIN links l ON l.course_contents_pk1 = t.pk1
LEFT JOIN course_assessment a ON a.pk1 = l.link_source_pk1
