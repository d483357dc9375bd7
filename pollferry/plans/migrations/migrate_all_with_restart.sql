-- The records that each migration writes per consultation, multiplied out from the input counts.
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
), records AS (
    SELECT 'users' AS target, name, a AS n FROM factors
    UNION ALL SELECT 'consultations', name, a * q * o * s FROM factors
    UNION ALL SELECT 'feedbacks', name, a * q * s * m FROM factors
    UNION ALL SELECT 'analytics', name, a * q * t * o * l FROM factors
)
SELECT target, name AS consultationId, sum(n)::BIGINT AS rows_written FROM records WHERE n > 0 GROUP BY ALL
