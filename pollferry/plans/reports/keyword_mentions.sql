-- For each keyword of a question, the answers whose English text has it as a word.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer,
        generate_subscripts(questions_answers_list, 1)::INT AS answer_pos
    FROM responses
), current_statistics AS (
    SELECT DISTINCT ON (public_consultation_id, question_number) *
    FROM question_total_answers
    WHERE public_consultation_id IS NOT NULL AND question_number IS NOT NULL
    ORDER BY _id DESC
), keywords AS (
    SELECT public_consultation_id AS consultation_key, question_number, lower(trim(k.lemmatized, ' ')) AS keyword,
        k.lemma_count
    FROM current_statistics, unnest(total_answers.main_keywords_en) AS listed(k)
    WHERE trim(k.lemmatized, ' ') <> ''
), words AS (
    SELECT _id || answer_pos AS answer_id, public_consultation_id AS consultation_key, answer.question_number,
        answer.main_sentiment_en.type AS label,
        lower(unnest(regexp_extract_all(
            CASE WHEN trim(answer.translated_answer, ' ') <> '' THEN answer.translated_answer
                WHEN answer.source_language = 'en' THEN answer.answer_text END,
            '[\p{L}\p{N}]+'
        ))) AS keyword
    FROM answers
)
SELECT consultation_key, question_number, keyword, count(DISTINCT answer_id) AS answers,
    count(answer_id) AS occurrences, count(DISTINCT answer_id) FILTER (label = 'positive') AS positive_answers,
    count(DISTINCT answer_id) FILTER (label = 'negative') AS negative_answers
FROM (SELECT DISTINCT consultation_key, question_number, keyword FROM keywords)
LEFT JOIN words USING (consultation_key, question_number, keyword)
GROUP BY ALL
