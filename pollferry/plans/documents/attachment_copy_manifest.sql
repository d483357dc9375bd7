-- Each uploaded file once, with its three target paths.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer,
        generate_subscripts(questions_answers_list, 1)::INT AS answer_pos
    FROM responses
)
SELECT _id AS feedbackId, answer_pos, answer.nameAttachment AS name, answer.source_language AS language,
    'attachments/' || a.public_consultation_id || '/999999/UploadedFiles/no-feedback-id/'
        || answer.nameAttachment AS originalFilePath,
    'attachments/' || a.public_consultation_id || '/999999/ExtractedFiles/no-feedback-id/'
        || answer.nameAttachment AS extractedFilePath,
    'attachments/' || a.public_consultation_id || '/999999/TranslatedFiles/no-feedback-id/'
        || answer.nameAttachment AS englishTextFilePath
FROM answers a
WHERE answer.nameAttachment IS NOT NULL
