-- The runs of three or more responses with no pause of half an hour, once all have arrived.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), timed AS (
    SELECT _id, public_consultation_id AS consultation_key, ('0x' || left(_id, 8))::BIGINT AS moment
    FROM responses
    WHERE public_consultation_id IS NOT NULL
), gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY consultation_key ORDER BY _id) AS gap FROM timed
), runs AS (
    SELECT *, count(*) FILTER (gap >= 1800) OVER (PARTITION BY consultation_key ORDER BY _id) AS run FROM gaps
)
SELECT consultation_key, min(moment) AS first_second, max(moment) AS last_second, count(*) AS responses
FROM runs
GROUP BY consultation_key, run
HAVING count(*) >= 3
