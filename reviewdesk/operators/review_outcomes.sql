SELECT uuid, correctness_score + design_score AS corr_des,
       CASE WHEN correctness_score + design_score = 200 THEN 'checked'
            WHEN correctness_score + design_score > 0 THEN 'edited' ELSE '-' END AS assessing
FROM cms_question
