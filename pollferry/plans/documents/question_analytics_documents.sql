-- One analytics document per analysed question.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer
    FROM responses
), current_statistics AS (
    SELECT DISTINCT ON (public_consultation_id, question_number) *
    FROM question_total_answers
    WHERE public_consultation_id IS NOT NULL AND question_number IS NOT NULL
    ORDER BY _id DESC
), rated AS (
    SELECT public_consultation_id, answer.question_number,
        answer.main_sentiment_en.type AS label, answer.main_sentiment_en.score
    FROM answers
), totals AS (
    SELECT public_consultation_id, question_number, count(*) AS n, avg(score) AS mean FROM rated GROUP BY ALL
), winners AS (
    SELECT public_consultation_id, question_number, label
    FROM rated
    WHERE label IS NOT NULL
    GROUP BY public_consultation_id, question_number, label
    QUALIFY row_number() OVER (PARTITION BY public_consultation_id, question_number ORDER BY count(*) DESC, label) = 1
)
SELECT public_consultation_id AS alias, question_number AS questionId, coalesce(n, 0) AS answers,
    label AS finalSentiment, CASE WHEN abs(mean) <= 1e-12 THEN 0 ELSE mean END AS sentimentScore,
    coalesce([s FOR s IN total_answers.main_sentences_edmundson_classical IF s IS NOT NULL], []) AS mainSentences,
    coalesce((
        SELECT list(item.lemmatized ORDER BY item.lemma_count DESC NULLS LAST, place)
        FROM unnest(total_answers.main_keywords_en) WITH ORDINALITY AS items(item, place)
        WHERE item.lemmatized IS NOT NULL
    ), []) AS keyPhrases,
    coalesce((
        SELECT list(item.text ORDER BY item.score DESC NULLS LAST, place)
        FROM unnest(total_answers.main_entities_en) WITH ORDINALITY AS items(item, place)
        WHERE item.text IS NOT NULL
    ), []) AS mainEntities
FROM current_statistics
LEFT JOIN totals USING (public_consultation_id, question_number)
LEFT JOIN winners USING (public_consultation_id, question_number)
