WITH complaints AS (
  SELECT DISTINCT f.cms_question_uuid AS uuid, f.created_at AS complained_at
  FROM cms_feedback AS f
  WHERE f.score = 0 AND f.cms_question_uuid IS NOT NULL
    AND f.attempt_uuid <> '00000000-0000-0000-0000-000000000000'
    AND CAST(f.created_at + INTERVAL 3 HOUR AS DATE) >= ${feedback_since}
    AND coalesce(f.comment_group, '') <> 'Too late'
    AND f.attempt_uuid IN (SELECT attempt_uuid FROM cms_question WHERE attempt_uuid IS NOT NULL))
SELECT c.uuid, c.complained_at, s.assignee, s.created_at AS answered_at
FROM complaints AS c
LEFT JOIN cms_question_status AS s
  ON s.question_uuid = c.uuid AND s.status = 'answered' AND s.created_at <= c.complained_at
QUALIFY row_number() OVER (PARTITION BY c.uuid, c.complained_at ORDER BY s.created_at DESC NULLS LAST, s.assignee NULLS LAST) = 1
