-- Each response that the same address followed up in the same consultation.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), submissions AS (
    SELECT _id, public_consultation_id AS consultation_key, nullif(lower(trim(user_info.email, ' ')), '') AS email,
        coalesce([[a.question_number, a.answer_text] FOR a IN questions_answers_list
            IF a.question_number IS NOT NULL AND a.answer_text IS NOT NULL], []) AS earlier
    FROM responses
), ordered AS (
    SELECT *, lead(_id) OVER sender AS next_feedback_id, lead(earlier) OVER sender AS later,
        max(_id) OVER (PARTITION BY consultation_key, email) AS final_feedback_id
    FROM submissions
    WHERE consultation_key IS NOT NULL AND email IS NOT NULL
    WINDOW sender AS (PARTITION BY consultation_key, email ORDER BY _id)
)
SELECT _id AS feedback_id, consultation_key, email, next_feedback_id, final_feedback_id,
    len(list_distinct([
        s[1] FOR s IN earlier || later IF NOT (list_contains(earlier, s) AND list_contains(later, s))
    ]))::INT AS changed_questions
FROM ordered
WHERE next_feedback_id IS NOT NULL
