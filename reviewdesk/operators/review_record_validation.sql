WITH r AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.question_uuid, a.assessor_status, a.author_uuid) AS copy
  FROM cms_question_assessor_status AS a)
SELECT question_uuid, assessor_status, author_uuid,
  CASE WHEN question_uuid IS NULL THEN 'null_question'
       WHEN question_uuid NOT IN (SELECT uuid FROM cms_question) THEN 'unknown_question'
       WHEN author_uuid IS NULL THEN 'null_author'
       WHEN author_uuid NOT IN (SELECT uuid FROM cms_user) THEN 'unknown_author'
       WHEN copy > 1 THEN 'repeat' END AS problem
FROM r
