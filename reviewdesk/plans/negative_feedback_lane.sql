-- uses: latest_negative_feedback, review_covered_questions
SELECT 'negative feedback' AS assignee, a.uuid,
       row_number() OVER (ORDER BY a.created_at, a.uuid) AS num,
       DATE '1999-12-31' AS priority, CAST(0 AS DOUBLE) AS percent_assessed
FROM latest_negative_feedback AS a
WHERE a.uuid NOT IN (SELECT question_uuid FROM review_covered_questions)
