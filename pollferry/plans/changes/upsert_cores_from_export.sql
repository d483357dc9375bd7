-- The cores after the raw export lines have replaced or joined them, with the outcome for each.
WITH core_lines AS (
    SELECT line_id, try_cast(line_text AS JSON) AS doc
    FROM export_lines
    WHERE collection_name = 'cores' AND json_type(try_cast(line_text AS JSON)) = 'OBJECT'
), incoming AS (
    SELECT DISTINCT ON (document_id)
        doc ->> '$._id."$oid"' AS document_id, doc ->> 'displayName' AS displayName, doc ->> 'name' AS name,
        doc ->> 'type' AS type, doc ->> 'title' AS title, doc ->> 'shortName' AS shortName,
        doc ->> 'startDate' AS startDate, doc ->> 'endDate' AS endDate, doc ->> 'modifiedDate' AS modifiedDate,
        doc ->> 'units' AS units,
        CASE WHEN json_type(doc -> 'totalFeedbacks') LIKE '%BIGINT' THEN try_cast(doc -> 'totalFeedbacks' AS BIGINT) END
            AS totalFeedbacks,
        doc ->> 'feedbackStatus' AS feedbackStatus,
        [o ->> '$' FOR o IN try_cast(doc -> 'owners' AS JSON[])] AS owners,
        [CASE WHEN json_type(l) = 'OBJECT' THEN {
            'parentId': CASE WHEN json_type(l -> 'parentId') LIKE '%BIGINT'
                THEN try_cast(l -> 'parentId' AS BIGINT) END,
            'childId': CASE WHEN json_type(l -> 'childId') LIKE '%BIGINT' THEN try_cast(l -> 'childId' AS BIGINT) END
        } END FOR l IN try_cast(doc -> 'links' AS JSON[])] AS links,
        [CASE WHEN json_type(s) = 'OBJECT' THEN {
            'order': CASE WHEN json_type(s -> 'order') LIKE '%BIGINT' THEN try_cast(s -> 'order' AS BIGINT) END,
            'questions': [CASE WHEN json_type(n) LIKE '%BIGINT' THEN try_cast(n AS BIGINT) END
                FOR n IN try_cast(s -> 'questions' AS JSON[])]
        } END FOR s IN try_cast(doc -> 'sets' AS JSON[])] AS sets,
        CASE WHEN json_type(doc -> 'questions_metadata') = 'OBJECT'
            THEN {'caseId': doc ->> '$.questions_metadata.caseId'} END AS questions_metadata
    FROM core_lines
    WHERE document_id IS NOT NULL
    ORDER BY line_id DESC
), earlier AS (
    SELECT DISTINCT _id AS document_id, * EXCLUDE (_id) FROM cores
), identical AS (
    SELECT * FROM incoming INTERSECT SELECT * FROM earlier
)
SELECT document_id,
    CASE WHEN document_id IN (SELECT document_id FROM identical) THEN 'unchanged'
        WHEN document_id IN (SELECT document_id FROM earlier) THEN 'updated'
        ELSE 'inserted' END AS outcome,
    * EXCLUDE (document_id)
FROM incoming
UNION ALL
SELECT document_id, 'kept', * EXCLUDE (document_id) FROM earlier ANTI JOIN incoming USING (document_id)
