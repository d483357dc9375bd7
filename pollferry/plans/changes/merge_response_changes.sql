-- The responses that remain once the last change to each has been applied.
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
)
SELECT _id AS document_id, * EXCLUDE (_id, change_id), change_id AS last_change_id FROM live_responses
