-- uses: worker_tenure_days
SELECT DISTINCT s.question_uuid, s.assignee, s.assignee_role, q.attempt_uuid, q.popularity,
       CAST(s.created_at + INTERVAL 3 HOUR AS DATE) AS day,
       q.correctness_score, q.design_score,
       CASE WHEN q.correctness_score IS NOT NULL THEN 1 ELSE 0 END AS flg_checked
FROM cms_question_status AS s
JOIN cms_question AS q ON s.question_uuid = q.uuid
LEFT JOIN worker_tenure_days AS t
  ON s.assignee = t.assignee AND t.num <= 3
 AND CAST(s.created_at + INTERVAL 3 HOUR AS DATE) = t.day
WHERE s.status = 'answered' AND s.assignee_role IN ('operator', 'methodist')
  AND lower(coalesce(s.status_reason, '')) <> 'identical'
  AND CAST(s.created_at + INTERVAL 3 HOUR AS DATE) >= ${answered_since}
  AND t.assignee IS NULL
