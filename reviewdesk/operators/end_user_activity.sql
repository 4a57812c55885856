WITH f AS (SELECT cms_question_uuid AS q, count(*) FILTER (WHERE score = 0) AS neg
           FROM cms_feedback WHERE cms_question_uuid IS NOT NULL GROUP BY 1)
SELECT q.user_id_external, count(*) AS questions, min(q.created_at) AS first_at, max(q.created_at) AS last_at,
       count(DISTINCT q.user_type_external) AS channels, count(f.q) AS rated_questions,
       CAST(coalesce(sum(f.neg), 0) AS BIGINT) AS negative_ratings
FROM cms_question AS q LEFT JOIN f ON f.q = q.uuid
WHERE q.user_id_external IS NOT NULL
GROUP BY 1
