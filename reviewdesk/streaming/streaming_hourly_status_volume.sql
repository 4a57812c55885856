SELECT date_trunc('hour', created_at) AS window_start, status, count(*) AS rows,
       count(DISTINCT question_uuid) AS questions
FROM cms_question_status WHERE created_at IS NOT NULL GROUP BY 1, 2
