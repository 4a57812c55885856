-- uses: review_outcomes
SELECT a.assignee, count(*) AS answered, count(*) FILTER (WHERE o.assessing = 'checked') AS checked,
       count(*) FILTER (WHERE o.assessing = 'edited') AS edited, count(*) FILTER (WHERE o.assessing = '-') AS unscored
FROM (SELECT DISTINCT assignee, question_uuid FROM cms_question_status WHERE status = 'answered') AS a
JOIN review_outcomes AS o ON o.uuid = a.question_uuid
GROUP BY 1
