SELECT s.assignee, CAST(s.created_at + INTERVAL 3 HOUR AS DATE) AS day, count(*) AS qty
FROM cms_question_status AS s
JOIN cms_user AS u
  ON s.assignee = u.name
 AND s.created_at BETWEEN u.created_at AND coalesce(u.deleted_at, TIMESTAMP '2031-12-31 00:00:00')
WHERE u.role = 'methodist' AND s.assignee_role = 'methodist'
GROUP BY 1, 2
