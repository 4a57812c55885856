-- uses: reviewed_questions
WITH f AS (SELECT cms_question_uuid AS q, bool_or(score IS NOT NULL) AS rated, bool_or(score = 0) AS neg
           FROM cms_feedback WHERE cms_question_uuid IS NOT NULL GROUP BY 1)
SELECT (r.question_uuid IS NOT NULL) AS reviewed, count(*) AS questions,
       count(*) FILTER (WHERE f.rated) AS rated, count(*) FILTER (WHERE f.neg) AS negative,
       CASE WHEN count(*) FILTER (WHERE f.rated) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE f.neg)::DOUBLE / count(*) FILTER (WHERE f.rated) END AS negative_share
FROM cms_question AS q
LEFT JOIN reviewed_questions AS r ON r.question_uuid = q.uuid
LEFT JOIN f ON f.q = q.uuid
GROUP BY 1
