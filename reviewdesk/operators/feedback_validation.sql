WITH r AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.cms_question_uuid, f.attempt_uuid, f.score, f.comment_group, f.created_at, f.user_input, f.score_description) AS copy
  FROM cms_feedback AS f)
SELECT cms_question_uuid, attempt_uuid, score, comment_group, created_at, user_input, score_description,
  CASE WHEN cms_question_uuid IS NULL THEN 'null_question'
       WHEN cms_question_uuid NOT IN (SELECT uuid FROM cms_question) THEN 'unknown_question'
       WHEN attempt_uuid IS NULL THEN 'null_attempt'
       WHEN attempt_uuid = '00000000-0000-0000-0000-000000000000' THEN 'no_attempt'
       WHEN attempt_uuid NOT IN (SELECT attempt_uuid FROM cms_question WHERE attempt_uuid IS NOT NULL) THEN 'unknown_attempt'
       WHEN score IS NULL THEN 'null_score'
       WHEN copy > 1 THEN 'repeat' END AS problem
FROM r
