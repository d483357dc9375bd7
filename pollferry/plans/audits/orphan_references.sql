-- The keys that no core has, with the one known key that differs in case or padding only.
WITH used AS (
    SELECT 'user_total_answers' AS collection_name, public_consultation_id AS consultation_key, _id
    FROM user_total_answers
    UNION ALL SELECT 'public_consultations', public_consultation_id, _id FROM public_consultations
    UNION ALL SELECT 'question_total_answers', public_consultation_id, _id FROM question_total_answers
)
SELECT collection_name, consultation_key, count(DISTINCT u._id) AS documents, min(u._id) AS first_document_id,
    CASE WHEN count(DISTINCT near.displayName) = 1 THEN min(near.displayName) END AS suggested_key
FROM used u
ANTI JOIN cores c ON c.displayName = consultation_key
LEFT JOIN cores near ON lower(trim(near.displayName, ' ')) = lower(trim(consultation_key, ' '))
GROUP BY collection_name, consultation_key
