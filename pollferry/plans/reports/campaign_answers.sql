-- The wordings of 80 or more characters that three or more responses gave to one question.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer
    FROM responses
), wordings AS (
    SELECT _id, public_consultation_id AS consultation_key, answer.question_number,
        trim(regexp_replace(lower(answer.answer_text), '[ \t\r\n]+', ' ', 'g'), ' ') AS wording
    FROM answers
), turnout AS (
    SELECT consultation_key, question_number, count(DISTINCT _id) AS respondents
    FROM wordings
    WHERE wording <> ''
    GROUP BY ALL
)
SELECT consultation_key, question_number, wording, count(DISTINCT _id) AS responses,
    count(DISTINCT _id) / respondents AS share, min(_id) AS first_feedback_id, max(_id) AS last_feedback_id
FROM wordings JOIN turnout USING (consultation_key, question_number)
WHERE length(wording) >= 80
GROUP BY consultation_key, question_number, wording, respondents
HAVING count(DISTINCT _id) >= 3
