SELECT question_uuid, assignee, assignee_role, status, status_reason, created_at, count(*) AS copies
FROM cms_question_status GROUP BY ALL HAVING count(*) > 1
