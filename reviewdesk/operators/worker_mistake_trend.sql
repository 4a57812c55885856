-- uses: regular_tasks
SELECT assignee, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS checked_rows,
       avg(correctness_score) AS avg_correctness, avg(design_score) AS avg_design,
       100 - (0.7 * avg(correctness_score) + 0.3 * avg(design_score)) AS mistake
FROM regular_tasks WHERE flg_checked = 1 GROUP BY 1, 2
