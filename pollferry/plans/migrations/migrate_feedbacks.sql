-- One feedback record per core, set, link, question and answer.
WITH answers AS (
    SELECT *, unnest(questions_answers_list) AS answer FROM user_total_answers
), link_groups AS (
    SELECT c.*, page."order" AS groupId, link.parentId AS linkedQuestionId, true AS has_links
    FROM cores c, unnest(c.sets) AS s(page), unnest(c.links) AS l(link)
    UNION ALL
    SELECT c.*, page."order", NULL, false
    FROM cores c, unnest(c.sets) AS s(page)
    WHERE len(c.links) = 0
)
SELECT c.name AS consultationId, a._id AS feedbackId, answer.question_number AS questionId, linkedQuestionId, groupId,
    answer.question_number AS answerIds, CASE WHEN q.is_open = 'true' THEN 'open' ELSE 'closed' END AS questionType,
    answer.answer_text, open_answers_language AS language, answer.translated_answer AS englishText,
    (try_cast(user_info.countries AS JSON) ->> '$.country') AS country, answer."group" AS poolId,
    CASE WHEN c.type = 'OPC_LAUNCHED' THEN 'EUSurvey' ELSE 'BRP' END AS kind,
    {
        'id': CASE WHEN answer.question_number = c.questions_metadata.caseId THEN answer.answer_text END,
        'name': user_info.name || ' ' || user_info.surname,
        'type': user_info.ind_type,
        'companySize': user_info.companySize
    } AS "user",
    {
        'name': answer.nameAttachment,
        'englishText': answer.translated_answer,
        'language': answer.source_language,
        'originalText': answer.answer_text,
        'originalFilePath': 'attachments/' || a.public_consultation_id || '/999999/UploadedFiles/no-feedback-id/'
            || answer.nameAttachment,
        'extractedFilePath': 'attachments/' || a.public_consultation_id || '/999999/ExtractedFiles/no-feedback-id/'
            || answer.nameAttachment,
        'englishTextFilePath': 'attachments/' || a.public_consultation_id || '/999999/TranslatedFiles/no-feedback-id/'
            || answer.nameAttachment
    } AS attachments
FROM answers a
JOIN link_groups c ON c.displayName = a.public_consultation_id
JOIN public_consultations q ON q.public_consultation_id = c.displayName
