-- uses: message_notes
SELECT s.assignee, CAST(s.created_at + INTERVAL 3 HOUR AS DATE) AS day,
       count(DISTINCT s.question_uuid) AS questions,
       count(DISTINCT s.question_uuid || '#' || CAST(n.pos AS VARCHAR)) AS notes
FROM cms_question_status AS s
JOIN cms_question AS q ON s.question_uuid = q.uuid
JOIN message_notes AS n ON n.uuid = q.uuid
WHERE s.status = 'answered' AND s.assignee_role = 'methodist'
  AND lower(coalesce(s.status_reason, '')) <> 'identical'
  AND CAST(s.created_at + INTERVAL 3 HOUR AS DATE) BETWEEN ${start} AND ${end}
  AND contains(n.note, lower(${keyword}))
GROUP BY 1, 2
