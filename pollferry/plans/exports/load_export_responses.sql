-- The raw response lines at their declared types.
WITH response_lines AS (
    SELECT line_id, try_cast(line_text AS JSON) AS doc
    FROM export_lines
    WHERE collection_name = 'user_total_answers' AND json_type(try_cast(line_text AS JSON)) = 'OBJECT'
)
SELECT line_id, doc ->> '$._id."$oid"' AS document_id, doc ->> 'public_consultation_id' AS public_consultation_id,
    doc ->> 'open_answers_language' AS open_answers_language,
    CASE WHEN json_type(doc -> 'user_info') = 'OBJECT' THEN {
        'name': doc ->> '$.user_info.name',
        'surname': doc ->> '$.user_info.surname',
        'email': doc ->> '$.user_info.email',
        'ind_type': doc ->> '$.user_info.ind_type',
        'companySize': doc ->> '$.user_info.companySize',
        'countries': doc ->> '$.user_info.countries'
    } END AS user_info,
    [CASE WHEN json_type(a) = 'OBJECT' THEN {
        'question_number': a ->> 'question_number',
        'answer_text': a ->> 'answer_text',
        'nameAttachment': a ->> 'nameAttachment',
        'translated_answer': a ->> 'translated_answer',
        'source_language': a ->> 'source_language',
        'group': a ->> 'group',
        'main_sentiment_en': CASE WHEN json_type(a -> 'main_sentiment_en') = 'OBJECT' THEN {
            'type': a ->> '$.main_sentiment_en.type',
            'score': CASE WHEN json_type(a -> '$.main_sentiment_en.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (a ->> '$.main_sentiment_en.score')::DOUBLE END
        } END
    } END FOR a IN try_cast(doc -> 'questions_answers_list' AS JSON[])] AS questions_answers_list
FROM response_lines
