-- For each plainly numbered question, the responses that answered it and those that stopped there.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer
    FROM responses
), asked AS (
    SELECT DISTINCT public_consultation_id AS consultation_key, question_number
    FROM public_consultations
    WHERE public_consultation_id IS NOT NULL AND regexp_full_match(question_number, '[1-9][0-9]{0,8}')
), given AS (
    SELECT _id, asked.*,
        rank() OVER (PARTITION BY _id ORDER BY try_cast(asked.question_number AS INT) DESC) = 1 AS is_last
    FROM answers
    JOIN asked ON consultation_key = public_consultation_id AND asked.question_number = answer.question_number
    WHERE trim(answer.answer_text, ' ') <> ''
), turnout AS (
    SELECT public_consultation_id AS consultation_key, count(*) AS n FROM responses GROUP BY ALL
)
SELECT consultation_key, question_number, coalesce(n, 0) AS responses, count(DISTINCT _id) AS answered,
    count(DISTINCT _id) / n AS answer_rate, count(DISTINCT _id) FILTER (is_last) AS stopped_here
FROM asked
LEFT JOIN given USING (consultation_key, question_number)
LEFT JOIN turnout USING (consultation_key)
GROUP BY consultation_key, question_number, n
