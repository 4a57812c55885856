WITH a AS (SELECT DISTINCT question_uuid FROM cms_question_status WHERE status = 'answered')
SELECT CAST(q.created_at + INTERVAL 3 HOUR AS DATE) AS day, q.user_type_external, count(*) AS questions,
       count(DISTINCT q.user_id_external) AS end_users, count(a.question_uuid) AS answered
FROM cms_question AS q LEFT JOIN a ON a.question_uuid = q.uuid
GROUP BY 1, 2
