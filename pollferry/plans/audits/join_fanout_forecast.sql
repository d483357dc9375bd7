-- Each key's input rows and the records that each migration writes for it.
WITH factors AS (
    SELECT displayName, name,
        (SELECT count(*) FROM user_total_answers WHERE public_consultation_id = displayName) AS r,
        (SELECT coalesce(sum(len(questions_answers_list)), 0) FROM user_total_answers
            WHERE public_consultation_id = displayName) AS a,
        (SELECT count(*) FROM public_consultations WHERE public_consultation_id = displayName) AS q,
        (SELECT count(*) FROM question_total_answers WHERE public_consultation_id = displayName) AS t,
        coalesce(len(owners), 0) AS o, coalesce(len(sets), 0) AS s, coalesce(len(links), 0) AS l,
        CASE WHEN links IS NULL THEN 0 ELSE greatest(len(links), 1) END AS m
    FROM cores
)
SELECT displayName AS consultation_key, count(*) AS core_rows, r AS response_rows, q AS question_rows,
    t AS statistics_rows, a::BIGINT AS answers, sum(a)::BIGINT AS users_records,
    sum(a * q * o * s)::BIGINT AS consultations_records, sum(a * q * s * m)::BIGINT AS feedbacks_records,
    sum(a * q * t * o * l)::BIGINT AS analytics_records
FROM factors
WHERE displayName IS NOT NULL
GROUP BY ALL
