SELECT CAST(created_at + INTERVAL 3 HOUR AS DATE) AS day, comment_group, count(*) AS ratings,
       count(DISTINCT cms_question_uuid) AS questions, count(*) FILTER (WHERE score = 0) AS negative,
       avg(score) AS avg_score
FROM cms_feedback GROUP BY 1, 2
