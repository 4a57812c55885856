SELECT f.cms_question_uuid AS uuid, max(f.created_at) AS created_at
FROM cms_feedback AS f
WHERE f.score = 0 AND f.cms_question_uuid IS NOT NULL AND f.attempt_uuid IS NOT NULL
  AND f.attempt_uuid <> '00000000-0000-0000-0000-000000000000'
  AND CAST(f.created_at + INTERVAL 3 HOUR AS DATE) >= ${feedback_since}
  AND coalesce(f.comment_group, '') <> 'Too late'
  AND f.attempt_uuid IN (SELECT attempt_uuid FROM cms_question WHERE attempt_uuid IS NOT NULL)
GROUP BY 1
