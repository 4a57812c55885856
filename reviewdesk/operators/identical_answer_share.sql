WITH r AS (SELECT assignee, CAST(created_at + INTERVAL 3 HOUR AS DATE) AS day, question_uuid,
                  lower(status_reason) = 'identical' AS ident
           FROM cms_question_status WHERE status = 'answered')
SELECT assignee, day, count(DISTINCT question_uuid) AS answered,
       count(DISTINCT CASE WHEN ident THEN question_uuid END) AS identical,
       CASE WHEN count(DISTINCT question_uuid) = 0 THEN NULL
            ELSE count(DISTINCT CASE WHEN ident THEN question_uuid END)::DOUBLE / count(DISTINCT question_uuid) END AS share
FROM r GROUP BY 1, 2
