-- The responses, share and rank of each choice of each closed question.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer
    FROM responses
), current_questions AS (
    SELECT DISTINCT ON (public_consultation_id, question_number) *
    FROM public_consultations
    WHERE public_consultation_id IS NOT NULL AND question_number IS NOT NULL
    ORDER BY _id DESC
), choices AS (
    SELECT a._id, a.public_consultation_id AS consultation_key, q.question_number,
        lower(trim(answer.answer_text, ' ')) AS choice
    FROM answers a
    JOIN current_questions q
        ON q.public_consultation_id = a.public_consultation_id AND q.question_number = answer.question_number
    WHERE q.is_open IS DISTINCT FROM 'true' AND trim(answer.answer_text, ' ') <> ''
), turnout AS (
    SELECT consultation_key, question_number, count(DISTINCT _id) AS respondents FROM choices GROUP BY ALL
), tally AS (
    SELECT consultation_key, question_number, choice, count(DISTINCT _id) AS responses FROM choices GROUP BY ALL
)
SELECT tally.*, responses / respondents AS share,
    rank() OVER (PARTITION BY consultation_key, question_number ORDER BY responses DESC)::INT AS choice_rank
FROM tally JOIN turnout USING (consultation_key, question_number)
