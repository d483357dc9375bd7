-- Each named entity with its mentions and the three consultations where it scores highest.
WITH current_statistics AS (
    SELECT DISTINCT ON (public_consultation_id, question_number) *
    FROM question_total_answers
    WHERE public_consultation_id IS NOT NULL AND question_number IS NOT NULL
    ORDER BY _id DESC
), mentioned AS (
    SELECT public_consultation_id AS consultation_key, e.type AS entity_type, e.text AS entity_text, e.score,
        row_number() OVER (PARTITION BY public_consultation_id, e.type, e.text ORDER BY e.score DESC NULLS LAST)
            AS place
    FROM current_statistics, unnest(total_answers.main_entities_en) AS listed(e)
    WHERE e.text IS NOT NULL
)
SELECT entity_type, entity_text, count(*) AS mentions, count(DISTINCT consultation_key) AS consultations,
    avg(score) AS mean_score,
    (list(consultation_key ORDER BY score DESC NULLS LAST, consultation_key) FILTER (place = 1))[1:3]
        AS top_consultations
FROM mentioned
GROUP BY ALL
