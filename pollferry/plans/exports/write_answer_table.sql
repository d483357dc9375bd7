-- One row per non-null answer of each distinct response.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer,
        generate_subscripts(questions_answers_list, 1)::INT AS answer_pos
    FROM responses
)
SELECT _id AS feedback_id, answer_pos,
    strftime(make_timestamp(('0x' || left(_id, 8))::BIGINT * 1000000)::DATE, '%Y-%m') AS submitted_month,
    public_consultation_id AS consultation_key, answer.question_number, answer.answer_text, answer.translated_answer,
    answer.source_language, answer.nameAttachment AS attachment_name, answer."group" AS pool_id,
    answer.main_sentiment_en.type AS sentiment, answer.main_sentiment_en.score AS sentiment_score
FROM answers
WHERE answer IS NOT NULL
