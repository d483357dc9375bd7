-- The first five responses of each kind, language and user type, by the SHA-256 of their ids.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), population AS (
    SELECT r._id AS feedback_id, c.displayName AS consultation_key,
        CASE WHEN c.type = 'OPC_LAUNCHED' THEN 'EUSurvey' ELSE 'BRP' END AS kind,
        open_answers_language AS language, user_info.ind_type AS user_type
    FROM responses r
    JOIN current_cores c ON c.displayName = r.public_consultation_id
)
SELECT *, row_number() OVER (PARTITION BY kind, language, user_type ORDER BY sha256(feedback_id))::INT AS draw_no,
    count(*) OVER (PARTITION BY kind, language, user_type) AS stratum_size
FROM population
QUALIFY draw_no <= 5
