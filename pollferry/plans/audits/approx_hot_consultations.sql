-- The keys with at least 2% of the response rows that have a key.
SELECT public_consultation_id AS consultation_key, count(*) AS estimated_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM user_total_answers
WHERE public_consultation_id IS NOT NULL
GROUP BY public_consultation_id
QUALIFY estimated_rows * 50 >= total_rows
