-- uses: confirmed_duplicate_pairs
SELECT uuid, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM (
  WITH RECURSIVE edges AS (
    SELECT query_question_uuid AS a, document_question_uuid AS b FROM confirmed_duplicate_pairs
    WHERE query_question_uuid <> document_question_uuid
    UNION SELECT document_question_uuid, query_question_uuid FROM confirmed_duplicate_pairs
    WHERE query_question_uuid <> document_question_uuid
  ),
  reach(uuid, other) AS (
    SELECT a, a FROM edges
    UNION
    SELECT r.uuid, e.b FROM reach AS r JOIN edges AS e ON e.a = r.other
  )
  SELECT uuid, other FROM reach
) AS x
GROUP BY uuid
