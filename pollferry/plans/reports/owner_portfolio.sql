-- Each owner's consultations, responses, attachments and units.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), owned AS (
    SELECT DISTINCT owner, displayName, type, feedbackStatus, units
    FROM current_cores c, unnest(c.owners) AS o(owner)
    WHERE trim(owner, ' ') <> ''
), intake AS (
    SELECT public_consultation_id AS displayName, count(*) AS n,
        sum(len([1 FOR a IN questions_answers_list IF a.nameAttachment IS NOT NULL])) AS files
    FROM responses
    GROUP BY ALL
)
SELECT owner, count(*) AS consultations, count(*) FILTER (type = 'OPC_LAUNCHED') AS surveys,
    count(*) FILTER (feedbackStatus = 'OPEN') AS open_consultations, coalesce(sum(n), 0)::BIGINT AS responses,
    coalesce(sum(files), 0)::BIGINT AS attachments, list_sort(list_distinct(list(units))) AS units
FROM owned LEFT JOIN intake USING (displayName)
GROUP BY owner
