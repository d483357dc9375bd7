-- Every question that another depends on. No shortest chain has more steps than its core has links.
WITH RECURSIVE current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), steps AS (
    SELECT DISTINCT displayName AS consultation_key, link.childId AS child, link.parentId AS parent,
        len(c.links) AS longest
    FROM current_cores c, unnest(c.links) AS l(link)
    WHERE link.childId IS NOT NULL AND link.parentId IS NOT NULL
), chains AS (
    SELECT consultation_key, child AS question_id, parent AS ancestor_id, 1 AS n FROM steps
    UNION
    SELECT c.consultation_key, question_id, parent, n + 1
    FROM chains c JOIN steps s ON s.consultation_key = c.consultation_key AND child = ancestor_id
    WHERE n < longest
), shortest AS (
    SELECT consultation_key, question_id, ancestor_id, min(n) AS distance FROM chains GROUP BY ALL
)
SELECT *, NOT EXISTS (FROM steps s WHERE s.consultation_key = c.consultation_key AND child = ancestor_id) AS is_root,
    bool_or(question_id = ancestor_id) OVER (PARTITION BY consultation_key, question_id) AS in_loop
FROM shortest c
