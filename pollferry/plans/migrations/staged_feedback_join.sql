-- The last stage of the feedback join: link groups, responses and questions of each consultation.
WITH link_groups AS (
    SELECT c.*, page."order" AS groupId, link.parentId AS linkedQuestionId, true AS has_links
    FROM cores c, unnest(c.sets) AS s(page), unnest(c.links) AS l(link)
    UNION ALL
    SELECT c.*, page."order", NULL, false
    FROM cores c, unnest(c.sets) AS s(page)
    WHERE len(c.links) = 0
)
SELECT c.displayName AS joinId, c.name AS consultationId, groupId, linkedQuestionId, r._id AS feedbackId,
    CASE WHEN q.is_open = 'true' THEN 'open' ELSE 'closed' END AS questionType,
    len(r.questions_answers_list)::INT AS answer_count
FROM user_total_answers r
JOIN link_groups c ON c.displayName = r.public_consultation_id
JOIN public_consultations q ON q.public_consultation_id = c.displayName
