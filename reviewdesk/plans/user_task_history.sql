SELECT q.created_at, q.uuid, q.assignee, q.status, q.body_searchable, f.user_input, f.score_description,
       q.assessor_status, q.correctness_score
FROM cms_question AS q
LEFT JOIN cms_feedback AS f ON f.cms_question_uuid = q.uuid
WHERE q.user_id_external = (SELECT user_id_external FROM cms_question WHERE user_id_external IS NOT NULL
                            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
ORDER BY q.created_at DESC NULLS FIRST
