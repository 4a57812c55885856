-- uses: worker_tenure_days, newcomer_tasks, reviewed_questions
SELECT t.assignee, min(t.day) AS first_day,
       list_sort(list(t.day) FILTER (WHERE t.num <= 3)) AS newcomer_days,
       coalesce(max(n.answered), 0) AS newcomer_answered, coalesce(max(n.reviewed), 0) AS newcomer_reviewed
FROM worker_tenure_days AS t
LEFT JOIN (SELECT x.assignee, count(*) AS answered, count(r.question_uuid) AS reviewed
           FROM (SELECT DISTINCT assignee, question_uuid FROM newcomer_tasks) AS x
           LEFT JOIN reviewed_questions AS r ON r.question_uuid = x.question_uuid
           GROUP BY 1) AS n ON n.assignee = t.assignee
GROUP BY t.assignee
