WITH owners AS (SELECT attempt_uuid, count(*) AS owners FROM cms_question WHERE attempt_uuid IS NOT NULL GROUP BY 1)
SELECT f.cms_question_uuid, f.attempt_uuid, f.score, f.created_at, o.owners
FROM cms_feedback AS f
JOIN owners AS o ON o.attempt_uuid = f.attempt_uuid
LEFT JOIN cms_question AS q ON q.uuid = f.cms_question_uuid
WHERE f.cms_question_uuid IS NOT NULL AND f.attempt_uuid <> '00000000-0000-0000-0000-000000000000'
  AND (q.attempt_uuid IS NULL OR q.attempt_uuid <> f.attempt_uuid)
