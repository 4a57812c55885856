-- uses: confirmed_duplicate_pairs
WITH pairs AS (
  SELECT query_question_uuid AS uuid, document_question_uuid AS answer_uuid FROM confirmed_duplicate_pairs
  UNION
  SELECT document_question_uuid, query_question_uuid FROM confirmed_duplicate_pairs)
SELECT p.uuid, count(*) OVER (PARTITION BY p.uuid) AS answers, p.answer_uuid,
       a.correctness_score + a.design_score AS score
FROM pairs AS p
JOIN cms_question AS q ON q.uuid = p.uuid
JOIN cms_question AS a ON a.uuid = p.answer_uuid
WHERE p.uuid NOT IN (SELECT question_uuid FROM cms_question_status WHERE question_uuid IS NOT NULL AND status IN ('answered', 'canceled'))
  AND p.answer_uuid IN (SELECT question_uuid FROM cms_question_status WHERE status = 'answered')
QUALIFY row_number() OVER (PARTITION BY p.uuid ORDER BY a.correctness_score + a.design_score DESC NULLS LAST, p.answer_uuid) = 1
