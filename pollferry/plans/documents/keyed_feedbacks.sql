-- One feedback record per answer that has a core.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer,
        generate_subscripts(questions_answers_list, 1)::INT AS answer_pos
    FROM responses
), current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), current_questions AS (
    SELECT DISTINCT ON (public_consultation_id, question_number) *
    FROM public_consultations
    WHERE public_consultation_id IS NOT NULL AND question_number IS NOT NULL
    ORDER BY _id DESC
)
SELECT a._id AS feedbackId, answer_pos, c.name AS consultationId, answer.question_number AS questionId,
    list_min([s."order" FOR s IN c.sets IF list_contains(s.questions::VARCHAR[], answer.question_number)]) AS groupId,
    list_min([l.parentId FOR l IN c.links IF l.childId::VARCHAR = answer.question_number]) AS linkedQuestionId,
    CASE WHEN q.is_open = 'true' THEN 'open' WHEN q._id IS NOT NULL THEN 'closed' END AS questionType,
    answer.answer_text, open_answers_language AS language, answer.translated_answer AS englishText,
    answer."group" AS poolId, (try_cast(user_info.countries AS JSON) ->> '$.country') AS country,
    {
        'id': [x.answer_text FOR x IN questions_answers_list
            IF x.question_number = c.questions_metadata.caseId AND x.answer_text IS NOT NULL][1],
        'name': user_info.name || ' ' || user_info.surname,
        'type': user_info.ind_type,
        'companySize': user_info.companySize
    } AS "user"
FROM answers a
JOIN current_cores c ON c.displayName = a.public_consultation_id
LEFT JOIN current_questions q
    ON q.public_consultation_id = a.public_consultation_id AND q.question_number = answer.question_number
WHERE answer IS NOT NULL
