-- How often each question is defined, listed in a set and answered.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer
    FROM responses
), current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), mentions AS (
    SELECT public_consultation_id AS consultation_key, question_number, _id AS definition FROM public_consultations
    UNION ALL BY NAME
    SELECT displayName AS consultation_key, number::VARCHAR AS question_number, true AS listing
    FROM current_cores c, unnest(c.sets) AS s(page), unnest(page.questions) AS n(number)
    UNION ALL BY NAME
    SELECT public_consultation_id AS consultation_key, answer.question_number, _id AS response FROM answers
), counted AS (
    SELECT consultation_key, question_number, count(DISTINCT definition) AS definitions, count(listing) AS listings,
        count(DISTINCT response) AS responses
    FROM mentions
    WHERE consultation_key IS NOT NULL AND question_number IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    CASE WHEN definitions = 0 THEN 'undefined'
        WHEN listings = 0 THEN 'unlisted'
        WHEN definitions > 1 OR listings > 1 THEN 'ambiguous'
        WHEN responses = 0 THEN 'unanswered'
        ELSE 'ok' END AS status
FROM counted
