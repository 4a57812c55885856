-- uses: reviewed_questions, confirmed_duplicate_pairs
SELECT question_uuid FROM reviewed_questions
UNION
SELECT p.document_question_uuid FROM confirmed_duplicate_pairs AS p
JOIN reviewed_questions AS r ON r.question_uuid = p.query_question_uuid
UNION
SELECT p.query_question_uuid FROM confirmed_duplicate_pairs AS p
JOIN reviewed_questions AS r ON r.question_uuid = p.document_question_uuid
