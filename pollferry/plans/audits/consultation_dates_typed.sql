-- Each core with its dates parsed. A date text is valid if printing it back gives the same text.
WITH date_texts AS (
    SELECT DISTINCT unnest([startDate, endDate, modifiedDate]) AS written FROM cores
), moments AS (
    SELECT written, try_strptime(written, ['%Y-%m-%d', '%Y-%m-%dT%H:%M:%SZ', '%Y/%m/%d %H:%M:%S', '%d/%m/%Y']) AS moment
    FROM date_texts
), valid_days AS (
    SELECT written, moment::DATE AS day
    FROM moments
    WHERE year(moment) > 0 AND written IN (
        strftime(moment, '%Y-%m-%d'), strftime(moment, '%Y-%m-%dT%H:%M:%SZ'),
        strftime(moment, '%Y/%m/%d %H:%M:%S'), strftime(moment, '%d/%m/%Y')
    )
)
SELECT DISTINCT _id AS document_id, displayName AS consultation_key,
    s.day AS start_date, e.day AS end_date, m.day AS modified_date,
    CASE WHEN startDate IS NULL OR endDate IS NULL THEN 'missing'
        WHEN s.day IS NULL OR e.day IS NULL THEN 'invalid'
        WHEN e.day < s.day THEN 'reversed'
        ELSE 'ok' END AS status,
    CASE WHEN e.day >= s.day THEN (e.day - s.day + 1)::INT END AS days_open
FROM cores
LEFT JOIN valid_days s ON s.written = startDate
LEFT JOIN valid_days e ON e.written = endDate
LEFT JOIN valid_days m ON m.written = modifiedDate
