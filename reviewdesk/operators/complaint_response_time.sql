WITH complaints AS (
  SELECT cms_question_uuid AS uuid, min(created_at) AS complained_at
  FROM cms_feedback
  WHERE score = 0 AND cms_question_uuid IS NOT NULL AND attempt_uuid <> '00000000-0000-0000-0000-000000000000'
    AND attempt_uuid IN (SELECT attempt_uuid FROM cms_question)
    AND CAST(created_at + INTERVAL 3 HOUR AS DATE) >= ${feedback_since} AND comment_group IS DISTINCT FROM 'Too late'
  GROUP BY 1)
SELECT uuid, complained_at, min(r.created_at) FILTER (r.created_at >= complained_at) AS reviewed_at,
  epoch_us(min(r.created_at) FILTER (r.created_at >= complained_at) - complained_at) / 3.6e9 AS response_hours,
  coalesce(bool_or(r.created_at < complained_at), false) AS reviewed_before
FROM complaints LEFT JOIN cms_review_event r ON r.question_uuid = uuid AND r.assessor_status IS NOT NULL
GROUP BY uuid, complained_at
