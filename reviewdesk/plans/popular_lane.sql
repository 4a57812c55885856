-- uses: review_covered_questions
SELECT 'popular question' AS assignee, q.uuid,
       row_number() OVER (ORDER BY q.created_at DESC NULLS FIRST, q.uuid) AS num,
       DATE '2032-12-31' AS priority, CAST(0 AS DOUBLE) AS percent_assessed
FROM cms_question AS q
WHERE q.popularity > 0 AND q.correctness_score IS NULL AND q.design_score IS NULL
  AND q.uuid NOT IN (SELECT question_uuid FROM review_covered_questions)
