WITH a AS (SELECT DISTINCT assignee, question_uuid FROM cms_question_status
           WHERE status = 'answered' AND question_uuid IS NOT NULL),
f AS (SELECT cms_question_uuid AS q, bool_or(score IS NOT NULL) AS rated, bool_or(score = 0) AS neg
      FROM cms_feedback WHERE cms_question_uuid IS NOT NULL GROUP BY 1)
SELECT a.assignee, count(*) AS answered, count(*) FILTER (WHERE f.rated) AS rated,
       count(*) FILTER (WHERE f.neg) AS negative,
       CASE WHEN count(*) FILTER (WHERE f.rated) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE f.neg)::DOUBLE / count(*) FILTER (WHERE f.rated) END AS negative_share
FROM a LEFT JOIN f ON f.q = a.question_uuid
GROUP BY a.assignee
