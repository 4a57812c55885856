-- uses: reviewed_questions, duplicate_clusters
SELECT question_uuid AS uuid, 'direct' AS via FROM reviewed_questions
UNION ALL
SELECT c.uuid, 'cluster' AS via
FROM duplicate_clusters AS c
WHERE c.cluster_id IN (SELECT d.cluster_id FROM duplicate_clusters AS d
                       JOIN reviewed_questions AS r ON r.question_uuid = d.uuid)
  AND c.uuid NOT IN (SELECT question_uuid FROM reviewed_questions)
