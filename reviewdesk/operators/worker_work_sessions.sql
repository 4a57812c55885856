WITH r AS (SELECT assignee, question_uuid, created_at,
                  lag(created_at) OVER (PARTITION BY assignee ORDER BY created_at) AS prev
           FROM cms_question_status WHERE created_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY assignee ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid
      FROM r)
SELECT assignee, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS rows,
       count(DISTINCT question_uuid) AS questions
FROM s GROUP BY assignee, sid
