SELECT DISTINCT question_uuid
FROM cms_question_assessor_status
WHERE assessor_status IS NOT NULL AND question_uuid IS NOT NULL
