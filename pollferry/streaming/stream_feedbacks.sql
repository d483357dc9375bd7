-- The feedback records once all responses have arrived.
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
SELECT a._id AS feedbackId, answer_pos, c.name AS consultationId,
    CASE WHEN c.type = 'OPC_LAUNCHED' THEN 'EUSurvey' ELSE 'BRP' END AS kind, answer.question_number AS questionId,
    CASE WHEN q.is_open = 'true' THEN 'open' WHEN q._id IS NOT NULL THEN 'closed' END AS questionType,
    answer.answer_text, answer.translated_answer AS englishText, open_answers_language AS language,
    (try_cast(user_info.countries AS JSON) ->> '$.country') AS country,
    CASE WHEN answer.question_number = c.questions_metadata.caseId THEN answer.answer_text END AS userId,
    'attachments/' || a.public_consultation_id || '/999999/UploadedFiles/no-feedback-id/'
        || answer.nameAttachment AS originalFilePath
FROM answers a
JOIN current_cores c ON c.displayName = a.public_consultation_id
LEFT JOIN current_questions q
    ON q.public_consultation_id = a.public_consultation_id AND q.question_number = answer.question_number
WHERE answer IS NOT NULL
