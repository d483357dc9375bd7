-- The difference between all user records after the changes and all user records before them.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), final_changes AS (
    SELECT DISTINCT ON (_id) * FROM response_changes ORDER BY change_id DESC
), live_responses AS (
    SELECT _id, public_consultation_id, open_answers_language, user_info, questions_answers_list, change_id
    FROM final_changes
    WHERE operation <> 'delete'
    UNION ALL
    SELECT _id, public_consultation_id, open_answers_language, user_info, questions_answers_list, NULL
    FROM responses ANTI JOIN final_changes USING (_id)
), answers AS (
    SELECT _id, public_consultation_id, user_info, unnest(questions_answers_list) AS answer, -1 AS sign FROM responses
    UNION ALL
    SELECT _id, public_consultation_id, user_info, unnest(questions_answers_list), 1 FROM live_responses
)
SELECT CASE WHEN answer.question_number = c.questions_metadata.caseId THEN answer.answer_text END AS userId,
    user_info.name AS name, user_info.email AS email,
    (try_cast(user_info.countries AS JSON) ->> '$.country') AS country,
    c.name AS consultationId, a._id AS feedbackId, user_info.ind_type AS userType, sum(sign)::BIGINT AS delta
FROM answers a
JOIN cores c ON c.displayName = a.public_consultation_id
GROUP BY ALL
HAVING sum(sign) <> 0
