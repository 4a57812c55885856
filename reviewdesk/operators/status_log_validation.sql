WITH r AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.question_uuid, s.assignee, s.assignee_role, s.status, s.status_reason, s.created_at) AS copy
  FROM cms_question_status AS s)
SELECT question_uuid, assignee, assignee_role, status, status_reason, created_at,
  CASE WHEN question_uuid IS NULL THEN 'null_question'
       WHEN question_uuid NOT IN (SELECT uuid FROM cms_question) THEN 'unknown_question'
       WHEN status IS NULL OR status NOT IN ('in_progress', 'answered', 'failed', 'canceled') THEN 'bad_status'
       WHEN assignee_role IS NULL OR assignee_role NOT IN ('methodist', 'operator') THEN 'bad_role'
       WHEN NOT EXISTS (SELECT 1 FROM cms_user AS u WHERE u.name = r.assignee) THEN 'unknown_assignee'
       WHEN NOT EXISTS (SELECT 1 FROM cms_user AS u WHERE u.name = r.assignee
                        AND r.created_at BETWEEN u.created_at AND coalesce(u.deleted_at, TIMESTAMP '9999-12-31 23:59:59')) THEN 'outside_account'
       WHEN copy > 1 THEN 'repeat' END AS problem
FROM r
