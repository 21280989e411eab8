-- Force-completion assessments that no current test-link item links to.
WITH current_item AS (
    SELECT DISTINCT pk1, cnthndlr_handle FROM course_contents c
    WHERE c.dtmodified = (SELECT max(c2.dtmodified) FROM course_contents c2 WHERE c2.pk1 = c.pk1)
)
SELECT a.pk1 AS assessment_pk1, cm.course_id, a.title
FROM course_assessment a
LEFT JOIN course_main cm ON cm.pk1 = a.crsmain_pk1
WHERE a.force_completion_ind = 'Y'
  AND NOT EXISTS (
      SELECT 1 FROM link l JOIN current_item ci ON ci.pk1 = l.course_contents_pk1
      WHERE l.link_source_table = 'COURSE_ASSESSMENT' AND l.link_source_pk1 = a.pk1
        AND ci.cnthndlr_handle LIKE 'resource/x-bb-asmt-%-link'
  )
