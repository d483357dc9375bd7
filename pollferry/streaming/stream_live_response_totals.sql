-- Each key's responses in the export and once all changes have arrived.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), final_changes AS (
    SELECT DISTINCT ON (_id) * FROM response_changes ORDER BY change_id DESC
), live_responses AS (
    SELECT _id, public_consultation_id, open_answers_language, user_info, questions_answers_list, change_id
    FROM final_changes
    WHERE operation <> 'delete'
    UNION ALL
    SELECT _id, public_consultation_id, open_answers_language, user_info, questions_answers_list, NULL
    FROM responses ANTI JOIN final_changes USING (_id)
), states AS (
    SELECT public_consultation_id, false AS is_live, 0 AS n FROM responses
    UNION ALL SELECT public_consultation_id, true, coalesce(len(questions_answers_list), 0) FROM live_responses
)
SELECT public_consultation_id AS consultation_key, count(*) FILTER (NOT is_live) AS exported,
    count(*) FILTER (is_live) AS live, sum(n)::BIGINT AS live_answers
FROM states
GROUP BY ALL
