SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id_external) AS INTEGER) AS rank,
       user_id_external, count(*) AS questions
FROM cms_question WHERE user_id_external IS NOT NULL
GROUP BY user_id_external
ORDER BY questions DESC, user_id_external
LIMIT ${k}
