-- uses: confirmed_duplicate_pairs, near_duplicate_questions
WITH answers AS (
  SELECT question_uuid, assignee, lower(status_reason) = 'identical' AS copied, created_at
  FROM cms_question_status
  WHERE status = 'answered' AND created_at IS NOT NULL AND question_uuid IN (SELECT uuid FROM cms_question)
), claims AS (
  SELECT question_uuid, assignee, max(created_at) AS claimed_at FROM answers WHERE copied GROUP BY ALL
), alike AS (
  SELECT query_question_uuid AS a, document_question_uuid AS b FROM confirmed_duplicate_pairs
  UNION SELECT document_question_uuid, query_question_uuid FROM confirmed_duplicate_pairs
  UNION SELECT uuid_a, uuid_b FROM near_duplicate_questions
  UNION SELECT uuid_b, uuid_a FROM near_duplicate_questions)
SELECT question_uuid, assignee, claimed_at FROM claims AS c
WHERE NOT EXISTS (
  SELECT 1 FROM alike AS s JOIN answers AS w ON w.question_uuid = s.b
  WHERE s.a = c.question_uuid AND s.b <> s.a AND w.created_at < c.claimed_at)
