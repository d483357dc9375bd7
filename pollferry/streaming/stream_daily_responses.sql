-- The daily counts once all responses have arrived.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
)
SELECT public_consultation_id AS consultation_key,
    make_timestamp(('0x' || left(_id, 8))::BIGINT * 1000000)::DATE AS submitted_on, count(*) AS responses,
    coalesce(sum(len([1 FOR a IN questions_answers_list IF a IS NOT NULL])), 0)::BIGINT AS answers,
    coalesce(sum(len([1 FOR a IN questions_answers_list IF a.nameAttachment IS NOT NULL])), 0)::BIGINT AS attachments
FROM responses
GROUP BY ALL
