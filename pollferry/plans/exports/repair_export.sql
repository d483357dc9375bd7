-- The documents that stay once misspelt keys are corrected and copies and outdated versions are dropped.
WITH documents AS (
    SELECT 'cores' AS collection_name, _id, displayName AS given_key, '' AS subject FROM cores
    UNION SELECT 'user_total_answers', _id, public_consultation_id, _id FROM user_total_answers
    UNION SELECT 'public_consultations', _id, public_consultation_id, question_number FROM public_consultations
    UNION SELECT 'question_total_answers', _id, public_consultation_id, question_number FROM question_total_answers
), spellings AS (
    SELECT lower(trim(displayName, ' ')) AS loose_key, min(displayName) AS known_key
    FROM cores GROUP BY ALL HAVING count(DISTINCT displayName) = 1
), corrected AS (
    SELECT *, coalesce(known_key, given_key) AS consultation_key
    FROM documents LEFT JOIN spellings ON loose_key = lower(trim(given_key, ' '))
)
SELECT collection_name, _id AS document_id, consultation_key, nullif(given_key, consultation_key) AS original_key
FROM corrected d
WHERE NOT EXISTS (
    SELECT 1 FROM corrected newer
    WHERE newer.collection_name = d.collection_name AND newer.consultation_key = d.consultation_key
        AND newer.subject = d.subject AND newer._id > d._id
)
