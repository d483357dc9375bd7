-- The responses counted by what is wrong with their country payload.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), payloads AS (
    SELECT _id, user_info.countries AS payload, try_cast(user_info.countries AS JSON) AS doc FROM responses
)
SELECT
    CASE WHEN payload IS NULL THEN 'missing'
        WHEN trim(payload, ' ') = '' THEN 'blank'
        WHEN NOT json_valid(payload) THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN (doc ->> 'country') IS NULL THEN 'no_country'
        WHEN json_type(doc -> 'country') <> 'VARCHAR' THEN 'not_text'
        ELSE 'ok' END AS status,
    count(*) AS responses, count(DISTINCT payload) AS distinct_payloads, min(_id) AS first_feedback_id
FROM payloads
GROUP BY ALL
