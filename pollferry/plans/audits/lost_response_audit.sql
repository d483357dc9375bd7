-- The responses that give a migration no record, with the first reason.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), usable_cores AS (
    SELECT 'users' AS target, displayName FROM cores
    UNION SELECT 'consultations', displayName FROM cores WHERE len(owners) > 0 AND len(sets) > 0
    UNION SELECT 'feedbacks', displayName FROM cores WHERE len(sets) > 0 AND links IS NOT NULL
    UNION SELECT 'analytics', displayName FROM cores WHERE len(links) > 0 AND len(owners) > 0
), attempts AS (
    SELECT unnest(['users', 'consultations', 'feedbacks', 'analytics']) AS target, _id AS feedback_id,
        public_consultation_id AS consultation_key, coalesce(len(questions_answers_list), 0) AS n
    FROM responses
), verdicts AS (
    SELECT target, feedback_id, consultation_key,
        CASE
            WHEN NOT EXISTS (FROM cores WHERE displayName = consultation_key) THEN 'no_core'
            WHEN n = 0 THEN 'no_answers'
            WHEN target <> 'users'
                AND NOT EXISTS (FROM public_consultations WHERE public_consultation_id = consultation_key)
                THEN 'no_questions'
            WHEN target = 'analytics'
                AND NOT EXISTS (FROM question_total_answers WHERE public_consultation_id = consultation_key)
                THEN 'no_statistics'
            WHEN NOT EXISTS (FROM usable_cores u WHERE u.target = a.target AND displayName = consultation_key)
                THEN 'core_lists'
        END AS reason
    FROM attempts a
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
