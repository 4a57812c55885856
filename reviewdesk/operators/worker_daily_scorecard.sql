-- uses: reviewed_questions
WITH r AS (SELECT assignee, CAST(created_at + INTERVAL 3 HOUR AS DATE) AS day, question_uuid, status
           FROM cms_question_status),
a AS (SELECT DISTINCT r.assignee, r.day, r.question_uuid FROM r WHERE status = 'answered' AND question_uuid IS NOT NULL)
SELECT g.assignee, g.day,
  (SELECT count(DISTINCT question_uuid) FROM r WHERE r.assignee IS NOT DISTINCT FROM g.assignee AND r.day IS NOT DISTINCT FROM g.day AND status = 'answered') AS answered,
  (SELECT count(DISTINCT question_uuid) FROM r WHERE r.assignee IS NOT DISTINCT FROM g.assignee AND r.day IS NOT DISTINCT FROM g.day AND status = 'failed') AS failed,
  (SELECT count(DISTINCT question_uuid) FROM r WHERE r.assignee IS NOT DISTINCT FROM g.assignee AND r.day IS NOT DISTINCT FROM g.day AND status = 'canceled') AS canceled,
  (SELECT count(DISTINCT question_uuid) FROM r WHERE r.assignee IS NOT DISTINCT FROM g.assignee AND r.day IS NOT DISTINCT FROM g.day AND status = 'in_progress') AS in_progress,
  (SELECT count(*) FROM a JOIN reviewed_questions AS rq ON rq.question_uuid = a.question_uuid
   WHERE a.assignee IS NOT DISTINCT FROM g.assignee AND a.day IS NOT DISTINCT FROM g.day) AS reviewed,
  (SELECT avg(q.correctness_score) FROM a JOIN cms_question AS q ON q.uuid = a.question_uuid
   WHERE a.assignee IS NOT DISTINCT FROM g.assignee AND a.day IS NOT DISTINCT FROM g.day) AS avg_correctness
FROM (SELECT DISTINCT assignee, day FROM r) AS g
