-- uses: answered_with_reviewer, message_notes
SELECT a.created_at, a.question_uuid, a.assignee, n.pos, n.note, a.reviewer, a.assessor_status
FROM answered_with_reviewer AS a
JOIN message_notes AS n ON n.uuid = a.question_uuid
WHERE contains(n.note, lower(${keyword}))
