WITH b AS (
  SELECT question_uuid, assignee, status, created_at,
         row_number() OVER (PARTITION BY question_uuid ORDER BY created_at DESC NULLS LAST,
           CASE status WHEN 'answered' THEN 4 WHEN 'failed' THEN 3 WHEN 'canceled' THEN 2 WHEN 'in_progress' THEN 1 ELSE 0 END DESC,
           assignee NULLS LAST, status) AS rn
  FROM cms_question_status WHERE question_uuid IS NOT NULL)
SELECT q.uuid,
       CASE WHEN b.question_uuid IS NULL THEN q.assignee ELSE b.assignee END AS assignee,
       CASE WHEN b.question_uuid IS NULL THEN q.status ELSE b.status END AS status,
       b.created_at AS status_at
FROM cms_question AS q LEFT JOIN b ON b.question_uuid = q.uuid AND b.rn = 1
