-- The responses and share of each choice of each closed question, per user type.
WITH answers AS (
    SELECT *, unnest(questions_answers_list) AS answer FROM user_total_answers
), current_questions AS (
    SELECT DISTINCT ON (public_consultation_id, question_number) * FROM public_consultations ORDER BY _id DESC
), choices AS (
    SELECT a._id, a.public_consultation_id AS consultation_key, q.question_number, user_info.ind_type AS user_type,
        lower(trim(answer.answer_text, ' ')) AS choice,
        count(DISTINCT a._id) OVER (PARTITION BY q._id, user_info.ind_type) AS respondents
    FROM answers a
    JOIN current_questions q
        ON q.public_consultation_id = a.public_consultation_id AND q.question_number = answer.question_number
    WHERE q.is_open IS DISTINCT FROM 'true' AND trim(answer.answer_text, ' ') <> ''
)
SELECT consultation_key, question_number, user_type, choice, count(DISTINCT _id) AS responses, respondents,
    responses / respondents AS share
FROM choices
GROUP BY consultation_key, question_number, user_type, choice, respondents
