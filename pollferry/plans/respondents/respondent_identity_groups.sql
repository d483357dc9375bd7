-- Each response with the smallest response id that it reaches through shared e-mails and case ids.
WITH RECURSIVE responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), members AS (
    SELECT r._id, nullif(lower(trim(user_info.email, ' ')), '') AS email,
        [trim(a.answer_text, ' ') FOR a IN questions_answers_list
            IF a.question_number = c.questions_metadata.caseId AND trim(a.answer_text, ' ') <> ''] AS case_ids
    FROM responses r
    LEFT JOIN current_cores c ON c.displayName = r.public_consultation_id
), handles AS (
    SELECT _id, 'email:' || email AS handle FROM members
    UNION SELECT _id, 'case:' || unnest(case_ids) FROM members
), links AS (
    SELECT DISTINCT one._id AS one, other._id AS other FROM handles one JOIN handles other USING (handle)
), reach AS (
    SELECT _id, _id AS reached FROM members
    UNION SELECT _id, other FROM reach JOIN links ON one = reached
)
SELECT reach._id AS feedback_id, min(reached) AS identity_id, count(*) AS group_responses,
    count(DISTINCT email) AS group_emails
FROM reach JOIN members ON members._id = reached
GROUP BY ALL
