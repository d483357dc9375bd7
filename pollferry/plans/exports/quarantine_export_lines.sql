-- The unusable raw lines, each with the first reason that applies.
WITH parsed AS (
    SELECT *, try_cast(line_text AS JSON) AS doc FROM export_lines
), checked AS (
    SELECT *, doc ->> '$._id."$oid"' AS document_id,
        CASE
            WHEN regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
            WHEN NOT json_valid(line_text) THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(doc -> '$._id."$oid"') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
            WHEN NOT regexp_full_match(doc ->> '$._id."$oid"', '[0-9a-f]{24}') THEN 'no_id'
            WHEN (doc ->> if(collection_name = 'cores', 'displayName', 'public_consultation_id')) IS NULL THEN 'no_key'
        END AS fault
    FROM parsed
)
SELECT line_id, collection_name, file_name, coalesce(fault, 'repeat') AS reason, line_text
FROM checked
QUALIFY fault IS NOT NULL OR line_id > min(line_id) OVER (PARTITION BY collection_name, document_id, fault)
