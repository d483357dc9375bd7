-- The upload paths that several responses claim.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer
    FROM responses
)
SELECT 'attachments/' || a.public_consultation_id || '/999999/UploadedFiles/no-feedback-id/'
        || answer.nameAttachment AS path,
    count(DISTINCT _id) AS responses, count(*) AS claims, count(DISTINCT answer.answer_text) AS distinct_texts,
    min(_id) AS first_feedback_id, max(_id) AS last_feedback_id
FROM answers a
WHERE path IS NOT NULL
GROUP BY path
HAVING count(DISTINCT _id) > 1
