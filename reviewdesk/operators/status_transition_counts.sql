WITH d AS (SELECT DISTINCT * FROM cms_question_status WHERE question_uuid IS NOT NULL),
o AS (SELECT status,
             row_number() OVER w AS rn, lag(status) OVER w AS prev
      FROM d WINDOW w AS (PARTITION BY question_uuid ORDER BY created_at NULLS LAST, status NULLS LAST,
                                                            assignee NULLS LAST, assignee_role NULLS LAST,
                                                            status_reason NULLS LAST))
SELECT CASE WHEN rn = 1 THEN 'start' ELSE prev END AS from_status, status AS to_status, count(*) AS transitions
FROM o GROUP BY 1, 2
