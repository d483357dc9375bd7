-- One user record per answer and matching core.
WITH answers AS (
    SELECT *, unnest(questions_answers_list) AS answer FROM user_total_answers
)
SELECT CASE WHEN answer.question_number = c.questions_metadata.caseId THEN answer.answer_text END AS userId,
    user_info.name AS name, user_info.email AS email,
    (try_cast(user_info.countries AS JSON) ->> '$.country') AS country,
    c.name AS consultationId, a._id AS feedbackId, user_info.ind_type AS userType
FROM answers a
JOIN cores c ON c.displayName = a.public_consultation_id
