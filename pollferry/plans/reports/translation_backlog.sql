-- Per consultation and language other than English, the free texts and those without a translation.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer
    FROM responses
), needs AS (
    SELECT *, coalesce(trim(answer.translated_answer, ' '), '') = '' AS pending
    FROM answers
    WHERE trim(answer.answer_text, ' ') <> '' AND answer.source_language <> 'en'
)
SELECT public_consultation_id AS consultation_key, answer.source_language, count(*) AS answers,
    count(*) FILTER (pending) AS pending_answers,
    coalesce(sum(length(answer.answer_text)) FILTER (pending), 0)::BIGINT AS pending_characters,
    count(answer.nameAttachment) FILTER (pending) AS pending_attachments
FROM needs
GROUP BY ALL
