-- uses: worker_daily_activity
SELECT assignee, day,
       row_number() OVER (PARTITION BY assignee ORDER BY day) AS num,
       row_number() OVER (PARTITION BY assignee ORDER BY day) <= 3 AS newcomer
FROM worker_daily_activity
