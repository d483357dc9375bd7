-- The documents of the consultation with the most response rows.
WITH busiest AS (
    SELECT public_consultation_id AS consultation_key
    FROM user_total_answers
    WHERE public_consultation_id IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), contents AS (
    SELECT 'cores' AS collection_name, displayName AS consultation_key, _id AS document_id, len(sets) AS list_size
    FROM cores
    UNION ALL
    SELECT 'user_total_answers', public_consultation_id, _id, len(questions_answers_list) FROM user_total_answers
    UNION ALL
    SELECT 'public_consultations', public_consultation_id, _id, NULL FROM public_consultations
    UNION ALL
    SELECT 'question_total_answers', public_consultation_id, _id, len(total_answers.main_keywords_en)
    FROM question_total_answers
)
SELECT collection_name, consultation_key, document_id, list_size::INT AS list_size
FROM contents JOIN busiest USING (consultation_key)
