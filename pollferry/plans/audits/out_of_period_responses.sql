-- The responses submitted outside their newest core's period.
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
), current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), submissions AS (
    SELECT DISTINCT _id AS feedback_id, public_consultation_id AS consultation_key,
        make_timestamp(('0x' || left(_id, 8))::BIGINT * 1000000)::DATE AS submitted_on
    FROM user_total_answers
)
SELECT feedback_id, consultation_key, submitted_on, if(submitted_on < s.day, 'early', 'late') AS timing,
    if(submitted_on < s.day, s.day - submitted_on, submitted_on - e.day)::INT AS days_outside
FROM submissions
JOIN current_cores ON displayName = consultation_key
LEFT JOIN valid_days s ON s.written = startDate
LEFT JOIN valid_days e ON e.written = endDate
WHERE submitted_on < s.day OR submitted_on > e.day
