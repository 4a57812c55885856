SELECT r.author_uuid, max(u.name) AS reviewer, count(*) AS records,
       count(DISTINCT CASE WHEN r.assessor_status IS NOT NULL THEN r.question_uuid END) AS finished,
       count(DISTINCT CASE WHEN r.assessor_status IS NULL THEN r.question_uuid END) AS pending,
       count(DISTINCT r.assessor_status) AS statuses
FROM cms_question_assessor_status AS r LEFT JOIN cms_user AS u ON u.uuid = r.author_uuid
GROUP BY r.author_uuid
