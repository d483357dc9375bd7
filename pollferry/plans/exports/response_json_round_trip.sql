-- The responses unchanged, which is what writing them and reading them back must give.
SELECT _id AS document_id, public_consultation_id, open_answers_language, user_info, questions_answers_list
FROM user_total_answers
