-- Each export file's lines by route, once all have arrived.
WITH routed AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
            WHEN json_type(try_cast(line_text AS JSON)) = 'OBJECT' THEN 'accepted'
            ELSE 'rejected' END AS route
    FROM export_lines
)
SELECT collection_name, file_name, count(*) FILTER (route = 'accepted') AS accepted_lines,
    count(*) FILTER (route = 'rejected') AS rejected_lines, count(*) FILTER (route = 'blank') AS blank_lines,
    coalesce(sum(strlen(line_text)) FILTER (route = 'accepted'), 0)::BIGINT AS accepted_bytes
FROM routed
GROUP BY ALL
