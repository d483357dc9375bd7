-- One nested document per response that has a core.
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
), nested AS (
    SELECT a._id,
        list({
            'questionId': answer.question_number,
            'questionText': q.question_text,
            'questionType': CASE WHEN q.is_open = 'true' THEN 'open' WHEN q._id IS NOT NULL THEN 'closed' END,
            'text': answer.answer_text,
            'englishText': answer.translated_answer
        } ORDER BY answer_pos) AS entries,
        list({
            'name': answer.nameAttachment,
            'originalFilePath': 'attachments/' || a.public_consultation_id || '/999999/UploadedFiles/no-feedback-id/'
                || answer.nameAttachment
        } ORDER BY answer_pos) FILTER (answer.nameAttachment IS NOT NULL) AS files
    FROM answers a
    LEFT JOIN current_questions q
        ON q.public_consultation_id = a.public_consultation_id AND q.question_number = answer.question_number
    WHERE answer IS NOT NULL
    GROUP BY ALL
)
SELECT r._id AS feedbackId, c.name AS consultationId,
    CASE WHEN c.type = 'OPC_LAUNCHED' THEN 'EUSurvey' ELSE 'BRP' END AS kind, open_answers_language AS language,
    user_info.name || ' ' || user_info.surname AS userName, user_info.ind_type AS userType,
    coalesce(entries, []) AS answers, coalesce(files, []) AS attachments
FROM responses r
JOIN current_cores c ON c.displayName = r.public_consultation_id
LEFT JOIN nested n ON n._id = r._id
