-- uses: answered_with_reviewer, message_notes
SELECT created_at, ${question_prefix} || question_uuid AS link, assignee, note, '' AS count,
       CASE WHEN user_type_external = 'messenger' THEN ${messenger_prefix} || user_id_external
            WHEN user_type_external = 'mobile_app' THEN ${app_prefix} || user_id_external
            ELSE '-' END AS "user",
       '' AS how_solved, reviewer AS assessor,
       CASE WHEN corr_des = 200 THEN 'checked' WHEN corr_des > 0 THEN 'edited' ELSE '-' END AS assessing
FROM (
  SELECT a.*, n.pos, n.note,
         row_number() OVER (PARTITION BY a.created_at
                            ORDER BY a.question_uuid, n.pos, a.reviewer NULLS LAST, a.assignee NULLS LAST) AS rn
  FROM answered_with_reviewer AS a
  JOIN message_notes AS n ON n.uuid = a.question_uuid
  WHERE contains(n.note, lower(${keyword}))
) AS c
WHERE rn = 1
