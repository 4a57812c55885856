SELECT uuid, ${question_prefix} || uuid AS link,
       CASE WHEN user_type_external = 'messenger' THEN ${messenger_prefix} || user_id_external
            WHEN user_type_external = 'mobile_app' THEN ${app_prefix} || user_id_external
            ELSE '-' END AS "user"
FROM cms_question
