WITH r AS (SELECT assignee, CAST(date_trunc('week', CAST(created_at + INTERVAL 3 HOUR AS DATE)) AS DATE) AS week, question_uuid
           FROM cms_question_status WHERE status = 'answered' AND question_uuid IS NOT NULL)
SELECT 'worker_week' AS level, assignee, week, count(DISTINCT question_uuid) AS answered FROM r GROUP BY 2, 3
UNION ALL
SELECT 'worker', assignee, NULL, count(DISTINCT question_uuid) FROM r GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT question_uuid) FROM r
