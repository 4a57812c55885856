-- uses: regular_tasks, review_covered_questions
SELECT n.assignee, n.day, n.question_uuid, n.assignee_role, n.popularity,
       row_number() OVER (PARTITION BY n.assignee, n.day
                          ORDER BY n.popularity DESC NULLS FIRST, n.question_uuid, n.assignee_role) AS num
FROM regular_tasks AS n
WHERE n.question_uuid NOT IN (SELECT question_uuid FROM review_covered_questions WHERE question_uuid IS NOT NULL)
