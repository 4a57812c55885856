WITH f AS (
  SELECT question_uuid, created_at, status,
         row_number() OVER (PARTITION BY question_uuid ORDER BY created_at NULLS LAST,
           CASE status WHEN 'answered' THEN 1 WHEN 'failed' THEN 2 ELSE 3 END) AS rn
  FROM cms_question_status
  WHERE status IN ('answered', 'failed', 'canceled') AND question_uuid IS NOT NULL)
SELECT q.uuid, f.status AS first_status, f.created_at AS first_at,
       (epoch_us(f.created_at) - epoch_us(q.created_at)) / 60000000.0 AS minutes
FROM f JOIN cms_question AS q ON q.uuid = f.question_uuid
WHERE f.rn = 1
