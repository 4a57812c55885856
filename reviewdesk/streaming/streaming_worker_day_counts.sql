SELECT assignee, CAST(created_at + INTERVAL 3 HOUR AS DATE) AS day, status, count(*) AS rows,
       count(DISTINCT question_uuid) AS questions
FROM cms_question_status GROUP BY 1, 2, 3
