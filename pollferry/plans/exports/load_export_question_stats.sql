-- One row per summary sentence, keyword and entity of the raw statistics lines.
WITH statistics_lines AS (
    SELECT line_id, try_cast(line_text AS JSON) AS doc
    FROM export_lines
    WHERE collection_name = 'question_total_answers' AND json_type(try_cast(line_text AS JSON)) = 'OBJECT'
), lists AS (
    SELECT *, 'sentence' AS item_kind, doc -> '$.total_answers.main_sentences_edmundson_classical[*]' AS elements
    FROM statistics_lines
    UNION ALL SELECT *, 'keyword', doc -> '$.total_answers.main_keywords_en[*]' FROM statistics_lines
    UNION ALL SELECT *, 'entity', doc -> '$.total_answers.main_entities_en[*]' FROM statistics_lines
), items AS (
    SELECT *, unnest(elements) AS item, generate_subscripts(elements, 1)::INT AS item_pos FROM lists
)
SELECT line_id, item_kind, item_pos, doc ->> 'public_consultation_id' AS public_consultation_id,
    doc ->> 'question_number' AS question_number,
    CASE item_kind WHEN 'sentence' THEN item ->> '$' WHEN 'keyword' THEN item ->> 'lemmatized'
        ELSE item ->> 'text' END AS item_text,
    CASE WHEN item_kind = 'keyword' AND json_type(item -> 'lemma_count') LIKE '%BIGINT'
        THEN try_cast(item -> 'lemma_count' AS BIGINT) END AS lemma_count,
    CASE WHEN item_kind = 'entity' THEN item ->> 'type' END AS entity_type,
    CASE WHEN item_kind = 'entity' AND json_type(item -> 'score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (item ->> 'score')::DOUBLE END AS score
FROM items
WHERE json_type(item) <> 'NULL'
