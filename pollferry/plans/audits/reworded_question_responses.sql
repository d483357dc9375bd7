-- Each wording of a reworded question, with the responses that answered while it was current.
WITH documents AS (
    SELECT DISTINCT *, ('0x' || left(_id, 8))::BIGINT AS second FROM public_consultations
    WHERE public_consultation_id IS NOT NULL AND question_number IS NOT NULL
), wordings AS (
    SELECT *, row_number() OVER in_turn AS wording_no, lead(second) OVER in_turn AS replaced_at
    FROM documents
    WINDOW in_turn AS (PARTITION BY public_consultation_id, question_number ORDER BY _id)
    QUALIFY wording_no > 1 OR replaced_at IS NOT NULL
), given AS (
    SELECT _id, public_consultation_id, answer.question_number, ('0x' || left(_id, 8))::BIGINT AS second
    FROM (SELECT *, unnest(questions_answers_list) AS answer FROM user_total_answers)
    WHERE trim(answer.answer_text, ' ') <> ''
)
SELECT public_consultation_id AS consultation_key, question_number, wording_no, w._id AS document_id, question_text,
    count(DISTINCT g._id) FILTER (
        (wording_no = 1 OR g.second >= w.second) AND (replaced_at IS NULL OR g.second < replaced_at)
    ) AS responses
FROM wordings w LEFT JOIN given g USING (public_consultation_id, question_number)
GROUP BY ALL
