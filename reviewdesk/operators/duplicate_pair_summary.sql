WITH s AS (
  SELECT query_question_uuid, document_question_uuid, count(*) AS judgements,
         count(DISTINCT coalesce("order", 1)) AS rounds,
         coalesce(bool_or(coalesce("order", 1) = 1 AND relevance = 1), false) AS accepted_first,
         coalesce(bool_or(coalesce("order", 1) > 1 AND relevance = 0), false) AS vetoed_later,
         coalesce(bool_or(coalesce("order", 1) > 1 AND relevance = 1), false) AS confirmed_later
  FROM cms_job_duplicate
  WHERE query_question_uuid IS NOT NULL AND document_question_uuid IS NOT NULL
  GROUP BY 1, 2)
SELECT a.*, a.accepted_first AND NOT a.vetoed_later AS confirmed,
       EXISTS (SELECT 1 FROM s AS b WHERE b.query_question_uuid = a.document_question_uuid
                                     AND b.document_question_uuid = a.query_question_uuid) AS reverse_judged
FROM s AS a
