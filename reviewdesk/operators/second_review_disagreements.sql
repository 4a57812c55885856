SELECT question_uuid, count(*) AS records, list_sort(list_distinct(list(assessor_status))) AS statuses,
       len(list_distinct(list(assessor_status))) = 1 AS agree, count(DISTINCT author_uuid) AS reviewers
FROM cms_question_assessor_status
WHERE question_uuid IS NOT NULL AND assessor_status IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
