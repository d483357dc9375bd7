-- For each link, the responses that answer its question and those of them that leave out its parent.
WITH current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores ORDER BY _id DESC
), steps AS (
    SELECT DISTINCT displayName AS consultation_key, link.childId AS question_id, link.parentId AS parent_id
    FROM (SELECT displayName, unnest(links) AS link FROM current_cores)
    WHERE link.childId IS NOT NULL AND link.parentId IS NOT NULL
), given AS (
    SELECT DISTINCT _id, public_consultation_id, answer.question_number
    FROM (SELECT *, unnest(questions_answers_list) AS answer FROM user_total_answers)
    WHERE trim(answer.answer_text, ' ') <> ''
)
SELECT consultation_key, question_id, parent_id, count(*) AS answered, count(*) - count(parent._id) AS without_parent
FROM steps
JOIN given child ON child.public_consultation_id = consultation_key AND child.question_number = question_id::VARCHAR
LEFT JOIN given parent ON parent._id = child._id AND parent.question_number = parent_id::VARCHAR
GROUP BY ALL
