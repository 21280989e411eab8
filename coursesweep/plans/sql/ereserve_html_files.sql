-- Library e-reserve HTML files in the course folders of term 1157.
SELECT DISTINCT file_name, full_path
FROM xyf_urls
WHERE regexp_full_match(file_name, '(DVD|VT|T)[0-9]{2,5}_(.+)\.html')
  AND full_path LIKE '/courses/1157-INST00-%'
