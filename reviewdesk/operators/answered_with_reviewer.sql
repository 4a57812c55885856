SELECT s.created_at, s.question_uuid, s.assignee, q.user_id_external, q.user_type_external,
       q.correctness_score + q.design_score AS corr_des, r.assessor_status, u.name AS reviewer
FROM cms_question_status AS s
JOIN cms_question AS q ON s.question_uuid = q.uuid
LEFT JOIN cms_question_assessor_status AS r ON r.question_uuid = q.uuid
LEFT JOIN cms_user AS u ON u.uuid = r.author_uuid
WHERE s.status = 'answered' AND s.assignee_role = 'methodist'
  AND lower(coalesce(s.status_reason, '')) <> 'identical'
  AND CAST(s.created_at + INTERVAL 3 HOUR AS DATE) BETWEEN ${start} AND ${end}
