-- Rows, documents and consultation keys of each collection.
SELECT 'cores' AS collection_name, count(*) AS row_count, count(DISTINCT _id) AS document_count,
    count(DISTINCT displayName) AS key_count, count(*) - count(displayName) AS null_key_rows
FROM cores
UNION ALL
SELECT 'user_total_answers' AS collection_name, count(*) AS row_count, count(DISTINCT _id) AS document_count,
    count(DISTINCT public_consultation_id) AS key_count, count(*) - count(public_consultation_id) AS null_key_rows
FROM user_total_answers
UNION ALL
SELECT 'public_consultations' AS collection_name, count(*) AS row_count, count(DISTINCT _id) AS document_count,
    count(DISTINCT public_consultation_id) AS key_count, count(*) - count(public_consultation_id) AS null_key_rows
FROM public_consultations
UNION ALL
SELECT 'question_total_answers' AS collection_name, count(*) AS row_count, count(DISTINCT _id) AS document_count,
    count(DISTINCT public_consultation_id) AS key_count, count(*) - count(public_consultation_id) AS null_key_rows
FROM question_total_answers
