WITH due AS (
  SELECT uuid, created_at + INTERVAL 24 HOURS AS due_at FROM cms_question
), known AS (
  SELECT d.uuid, bool_or(true) AS started, bool_or(a.status IN ('answered', 'failed', 'canceled')) AS done
  FROM due AS d JOIN cms_status_arrival AS a ON a.question_uuid = d.uuid AND a.received_at <= d.due_at
  GROUP BY d.uuid)
SELECT uuid, due_at, coalesce(started, false) AS started
FROM due LEFT JOIN known USING (uuid)
WHERE due_at < (SELECT max(received_at) FROM cms_status_arrival) AND NOT coalesce(done, false)
