WITH r AS (
  SELECT cms_question_uuid, attempt_uuid, score, comment_group, user_input, created_at,
         lag(created_at) OVER (PARTITION BY cms_question_uuid, attempt_uuid, score, comment_group, user_input
                               ORDER BY created_at) AS prev
  FROM cms_feedback WHERE created_at IS NOT NULL)
SELECT cms_question_uuid, attempt_uuid, score, comment_group, user_input, count(*) AS rows,
       count(*) FILTER (WHERE prev IS NOT NULL AND created_at - prev <= INTERVAL 60 MINUTE) AS resends
FROM r GROUP BY 1, 2, 3, 4, 5
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND created_at - prev <= INTERVAL 60 MINUTE) > 0
