-- Every path and JSON type below the root of the raw lines, found by descending one level at a time.
WITH RECURSIVE nodes AS (
    SELECT collection_name, line_id, NULL::VARCHAR AS path, try_cast(line_text AS JSON) AS node
    FROM export_lines
    WHERE json_type(try_cast(line_text AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT collection_name, line_id,
        CASE WHEN json_type(node) = 'ARRAY' THEN nodes.path || '[]' ELSE concat(nodes.path || '.', member.key) END,
        member.value
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), counted AS (
    SELECT collection_name, path,
        CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN regexp_full_match(node, '-?[0-9]+') THEN 'integer'
            ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
        count(*) AS value_count, count(DISTINCT line_id) AS line_count
    FROM nodes
    WHERE path IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(nullif(json_type, 'null')) OVER (PARTITION BY collection_name, path) > 1 AS mixed FROM counted
