-- uses: worker_tenure_days
SELECT DISTINCT s.question_uuid, s.assignee, q.attempt_uuid, q.popularity,
       CAST(s.created_at + INTERVAL 3 HOUR AS DATE) AS day
FROM cms_question_status AS s
JOIN cms_question AS q ON s.question_uuid = q.uuid
JOIN worker_tenure_days AS t
  ON s.assignee = t.assignee AND t.num <= 3
 AND CAST(s.created_at + INTERVAL 3 HOUR AS DATE) = t.day
WHERE s.status = 'answered' AND s.assignee_role = 'methodist'
  AND lower(coalesce(s.status_reason, '')) <> 'identical'
  AND CAST(s.created_at + INTERVAL 3 HOUR AS DATE) >= ${answered_since}
