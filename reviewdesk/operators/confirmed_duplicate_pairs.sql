SELECT DISTINCT a.query_question_uuid, a.document_question_uuid
FROM cms_job_duplicate AS a
WHERE a.query_question_uuid IS NOT NULL AND a.document_question_uuid IS NOT NULL
  AND coalesce(a."order", 1) = 1 AND a.relevance = 1
  AND NOT EXISTS (
    SELECT 1 FROM cms_job_duplicate AS b
    WHERE b.query_question_uuid = a.query_question_uuid
      AND b.document_question_uuid = a.document_question_uuid
      AND coalesce(b."order", 1) > 1 AND b.relevance = 0)
