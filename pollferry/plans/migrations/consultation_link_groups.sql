-- One row per core, set and link; a core with an empty list of links gets one null link.
WITH link_groups AS (
    SELECT c.*, page."order" AS groupId, link.parentId AS linkedQuestionId, true AS has_links
    FROM cores c, unnest(c.sets) AS s(page), unnest(c.links) AS l(link)
    UNION ALL
    SELECT c.*, page."order", NULL, false
    FROM cores c, unnest(c.sets) AS s(page)
    WHERE len(c.links) = 0
)
SELECT displayName AS joinId, name AS consultationId, type, questions_metadata.caseId, groupId, linkedQuestionId,
    has_links
FROM link_groups
