-- The user records of the raw export lines that are JSON objects.
WITH core_lines AS (
    SELECT line_id, try_cast(line_text AS JSON) AS doc
    FROM export_lines
    WHERE collection_name = 'cores' AND json_type(try_cast(line_text AS JSON)) = 'OBJECT'
), response_lines AS (
    SELECT line_id, try_cast(line_text AS JSON) AS doc
    FROM export_lines
    WHERE collection_name = 'user_total_answers' AND json_type(try_cast(line_text AS JSON)) = 'OBJECT'
), answers AS (
    SELECT doc, unnest(try_cast(doc -> 'questions_answers_list' AS JSON[])) AS answer FROM response_lines
)
SELECT CASE WHEN (answer ->> 'question_number') = (c.doc ->> '$.questions_metadata.caseId')
        THEN answer ->> 'answer_text' END AS userId,
    a.doc ->> '$.user_info.name' AS name, a.doc ->> '$.user_info.email' AS email,
    try_cast(a.doc ->> '$.user_info.countries' AS JSON) ->> '$.country' AS country,
    c.doc ->> 'name' AS consultationId, a.doc ->> '$._id."$oid"' AS feedbackId,
    a.doc ->> '$.user_info.ind_type' AS userType
FROM answers a
JOIN core_lines c ON (c.doc ->> 'displayName') = (a.doc ->> 'public_consultation_id')
