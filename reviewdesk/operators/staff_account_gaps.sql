WITH r AS (
  SELECT s.assignee, s.created_at,
    CASE WHEN NOT EXISTS (SELECT 1 FROM cms_user AS u WHERE u.name = s.assignee) THEN 'no_account'
         WHEN NOT EXISTS (SELECT 1 FROM cms_user AS u WHERE u.name = s.assignee
                          AND s.created_at BETWEEN u.created_at AND coalesce(u.deleted_at, TIMESTAMP '9999-12-31 23:59:59'))
         THEN 'outside_lifetime' END AS reason
  FROM cms_question_status AS s)
SELECT assignee, reason, count(*) AS rows, min(created_at) AS first_at, max(created_at) AS last_at
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
