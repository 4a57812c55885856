-- uses: regular_tasks
WITH days AS (SELECT DISTINCT assignee, day FROM regular_tasks),
counts AS (
  SELECT d.assignee, d.day, count(DISTINCT r.question_uuid) AS solved,
         count(DISTINCT CASE WHEN r.correctness_score + r.design_score IS NOT NULL THEN r.question_uuid END) AS reviewed,
         count(DISTINCT CASE WHEN r.correctness_score + r.design_score <> 200 THEN r.question_uuid END) AS faulty
  FROM days AS d
  LEFT JOIN regular_tasks AS r
    ON r.assignee IS NOT DISTINCT FROM d.assignee AND r.day BETWEEN d.day - 15 AND d.day - 1
  GROUP BY 1, 2)
SELECT *, faulty / nullif(reviewed, 0) AS faulty_share,
       CASE WHEN reviewed = 0 THEN NULL WHEN reviewed = solved THEN 0
            ELSE 1.28 * sqrt((faulty / reviewed) * (1 - faulty / reviewed) / reviewed * (solved - reviewed) / (solved - 1)) END AS margin
FROM counts
