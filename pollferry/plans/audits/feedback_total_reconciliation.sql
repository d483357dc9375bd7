-- Each key's stored counter against its distinct responses.
WITH current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), compared AS (
    SELECT coalesce(c.displayName, r.public_consultation_id) AS consultation_key, c.totalFeedbacks AS declared,
        count(DISTINCT r._id) AS exported
    FROM current_cores c
    FULL JOIN user_total_answers r ON r.public_consultation_id = c.displayName
    GROUP BY ALL
)
SELECT *, exported - declared AS difference,
    CASE WHEN consultation_key NOT IN (SELECT displayName FROM current_cores) THEN 'no_core'
        WHEN declared IS NULL THEN 'undeclared'
        WHEN exported = declared THEN 'equal'
        WHEN exported < declared THEN 'short'
        ELSE 'surplus' END AS status
FROM compared
WHERE consultation_key IS NOT NULL
