WITH r AS (SELECT assignee, CAST(created_at + INTERVAL 3 HOUR AS DATE) AS day, assignee_role, question_uuid
           FROM cms_question_status WHERE status = 'answered' AND assignee_role IN ('methodist', 'operator')),
g AS (SELECT assignee, day FROM r GROUP BY 1, 2
      HAVING bool_or(assignee_role = 'methodist') AND bool_or(assignee_role = 'operator'))
SELECT g.assignee, g.day,
  (SELECT count(DISTINCT question_uuid) FROM r WHERE r.assignee IS NOT DISTINCT FROM g.assignee AND r.day IS NOT DISTINCT FROM g.day AND assignee_role = 'methodist') AS methodist_questions,
  (SELECT count(DISTINCT question_uuid) FROM r WHERE r.assignee IS NOT DISTINCT FROM g.assignee AND r.day IS NOT DISTINCT FROM g.day AND assignee_role = 'operator') AS operator_questions,
  (SELECT count(*) FROM (SELECT question_uuid FROM r WHERE r.assignee IS NOT DISTINCT FROM g.assignee AND r.day IS NOT DISTINCT FROM g.day AND question_uuid IS NOT NULL
                         GROUP BY 1 HAVING bool_or(assignee_role = 'methodist') AND bool_or(assignee_role = 'operator'))) AS both_roles
FROM g
