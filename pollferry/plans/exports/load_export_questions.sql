-- The raw question lines as text fields, labelled open or closed.
WITH question_lines AS (
    SELECT line_id, try_cast(line_text AS JSON) AS doc
    FROM export_lines
    WHERE collection_name = 'public_consultations' AND json_type(try_cast(line_text AS JSON)) = 'OBJECT'
)
SELECT line_id, doc ->> '$._id."$oid"' AS document_id, doc ->> 'public_consultation_id' AS public_consultation_id,
    doc ->> 'question_number' AS question_number, doc ->> 'question_text' AS question_text,
    doc ->> 'is_open' AS is_open, CASE WHEN (doc ->> 'is_open') = 'true' THEN 'open' ELSE 'closed' END AS questionType
FROM question_lines
