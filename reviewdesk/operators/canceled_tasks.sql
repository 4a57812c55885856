SELECT DISTINCT s.question_uuid, s.assignee, q.attempt_uuid, q.popularity,
       CAST(s.created_at + INTERVAL 3 HOUR AS DATE) AS day
FROM cms_question_status AS s
JOIN cms_question AS q ON s.question_uuid = q.uuid
WHERE s.status = 'canceled' AND s.assignee_role = 'methodist'
  AND CAST(s.created_at + INTERVAL 3 HOUR AS DATE) >= ${canceled_since}
