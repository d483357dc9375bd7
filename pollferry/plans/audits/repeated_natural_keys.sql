-- The natural keys that have several rows, and whether those rows conflict.
WITH keyed AS (
    SELECT 'cores' AS collection_name, displayName AS consultation_key, NULL::VARCHAR AS question_number, _id,
        json_array(name, type, title, shortName, startDate, endDate, modifiedDate, units, totalFeedbacks,
            feedbackStatus, owners, links, sets, questions_metadata) AS content
    FROM cores
    UNION ALL
    SELECT 'public_consultations', public_consultation_id, question_number, _id, json_array(question_text, is_open)
    FROM public_consultations
    WHERE question_number IS NOT NULL
    UNION ALL
    SELECT 'question_total_answers', public_consultation_id, question_number, _id, json_array(total_answers)
    FROM question_total_answers
    WHERE question_number IS NOT NULL
)
SELECT collection_name, consultation_key, question_number, count(*) AS row_count, count(DISTINCT _id) AS documents,
    max(_id) AS newest_id, count(DISTINCT content) > 1 AS conflicting
FROM keyed
WHERE consultation_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
