-- Each response's first case id, and whether it gave none, one or several.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), given AS (
    SELECT r._id, c.name, c.questions_metadata.caseId,
        [trim(a.answer_text, ' ') FOR a IN questions_answers_list
            IF a.question_number = c.questions_metadata.caseId AND trim(a.answer_text, ' ') <> ''] AS case_ids
    FROM responses r
    JOIN current_cores c ON c.displayName = r.public_consultation_id
)
SELECT _id AS feedbackId, name AS consultationId, case_ids[1] AS userId,
    coalesce(len(list_distinct(case_ids)), 0)::INT AS case_id_count,
    CASE WHEN caseId IS NULL THEN 'not_asked'
        WHEN case_id_count = 0 THEN 'missing'
        WHEN case_id_count = 1 THEN 'single'
        ELSE 'conflict' END AS status
FROM given
