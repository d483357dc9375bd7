-- Each consultation's responses in batches of 16384 bytes of text.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), sized AS (
    SELECT _id, public_consultation_id AS consultation_key,
        coalesce(list_sum([strlen(concat(a.answer_text, a.translated_answer)) FOR a IN questions_answers_list]), 0)
            AS size
    FROM responses
    WHERE public_consultation_id IS NOT NULL
), placed AS (
    SELECT *, ((sum(size) OVER (PARTITION BY consultation_key ORDER BY _id) - size) // 16384)::BIGINT AS batch_no
    FROM sized
)
SELECT consultation_key, batch_no, count(*) AS responses, sum(size)::BIGINT AS text_bytes,
    min(_id) AS first_feedback_id, max(_id) AS last_feedback_id
FROM placed
GROUP BY ALL
