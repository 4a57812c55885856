WITH q AS (
  SELECT question_uuid, count(*) AS records, count(DISTINCT assessor_status) AS statuses
  FROM cms_question_assessor_status
  WHERE question_uuid IS NOT NULL AND assessor_status IS NOT NULL
  GROUP BY 1 HAVING count(*) >= 2),
a AS (SELECT DISTINCT assignee, question_uuid FROM cms_question_status
      WHERE status = 'answered' AND question_uuid IS NOT NULL)
SELECT a.assignee, count(*) AS multi_reviewed, count(*) FILTER (WHERE q.statuses = 1) AS agreeing,
       count(*) FILTER (WHERE q.statuses = 1)::DOUBLE / count(*) AS agreement_share
FROM a JOIN q ON q.question_uuid = a.question_uuid
GROUP BY 1
