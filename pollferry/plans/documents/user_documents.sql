-- One document per respondent e-mail.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), submissions AS (
    SELECT _id, public_consultation_id, nullif(lower(trim(user_info.email, ' ')), '') AS email,
        user_info.name, user_info.surname, user_info.ind_type,
        (try_cast(user_info.countries AS JSON) ->> '$.country') AS country
    FROM responses
)
SELECT email, arg_max(s.name, s._id) AS name, arg_max(surname, s._id) AS surname,
    arg_max(ind_type, s._id) AS userType, arg_max(country, s._id) AS country,
    count(DISTINCT s._id) AS responses, max(s._id) AS lastFeedbackId,
    list_sort(list_distinct(list(c.name))) AS consultationIds
FROM submissions s
LEFT JOIN cores c ON c.displayName = s.public_consultation_id
WHERE email IS NOT NULL
GROUP BY email
