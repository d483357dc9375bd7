-- One consultation record per answer that has a core and a question.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer,
        generate_subscripts(questions_answers_list, 1)::INT AS answer_pos
    FROM responses
), current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), current_questions AS (
    SELECT DISTINCT ON (public_consultation_id, question_number) *
    FROM public_consultations
    WHERE public_consultation_id IS NOT NULL AND question_number IS NOT NULL
    ORDER BY _id DESC
)
SELECT a._id AS feedbackId, answer_pos, c.name AS consultationId, c.displayName AS alias, c.title,
    c.feedbackStatus AS status, CASE WHEN c.type = 'OPC_LAUNCHED' THEN 'EUSurvey' ELSE 'BRP' END AS kind,
    coalesce([o FOR o IN c.owners IF o IS NOT NULL], []) AS authors,
    list_min([s."order" FOR s IN c.sets IF list_contains(s.questions::VARCHAR[], answer.question_number)]) AS groupId,
    CASE WHEN len(c.sets) = 1 THEN 'section' WHEN q.is_open = 'true' THEN 'open' ELSE 'close' END AS groupType,
    c.displayName || '_' || q.question_number AS questionId, q.question_text AS questionText,
    q.question_number AS questionOrder, CASE WHEN q.is_open = 'true' THEN 'open' ELSE 'close' END AS questionType,
    answer.answer_text AS answerText
FROM answers a
JOIN current_cores c ON c.displayName = a.public_consultation_id
JOIN current_questions q
    ON q.public_consultation_id = a.public_consultation_id AND q.question_number = answer.question_number
