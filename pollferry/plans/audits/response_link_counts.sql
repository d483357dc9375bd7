-- The rows of the join of responses and link groups, counted by producing them.
WITH link_groups AS (
    SELECT c.*, page."order" AS groupId, link.parentId AS linkedQuestionId, true AS has_links
    FROM cores c, unnest(c.sets) AS s(page), unnest(c.links) AS l(link)
    UNION ALL
    SELECT c.*, page."order", NULL, false
    FROM cores c, unnest(c.sets) AS s(page)
    WHERE len(c.links) = 0
)
SELECT CASE WHEN c.type = 'OPC_LAUNCHED' THEN 'EUSurvey' ELSE 'BRP' END AS kind,
    count(linkedQuestionId) AS linked_rows, count(*) - count(linkedQuestionId) AS unlinked_rows,
    count(DISTINCT r._id) AS responses
FROM user_total_answers r
JOIN link_groups c ON c.displayName = r.public_consultation_id
GROUP BY ALL
