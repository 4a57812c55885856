-- uses: regular_tasks
SELECT assignee_role, CAST(floor(correctness_score / 10) * 10 AS INTEGER) AS bucket, count(*) AS rows,
       count(DISTINCT question_uuid) AS questions
FROM regular_tasks WHERE flg_checked = 1 GROUP BY 1, 2
