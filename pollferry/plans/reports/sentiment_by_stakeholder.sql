-- Labelled answers by kind, user type, company size and language, with all subtotals.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer
    FROM responses
), current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), labelled AS (
    SELECT a._id, CASE WHEN c.type = 'OPC_LAUNCHED' THEN 'EUSurvey' ELSE 'BRP' END AS kind,
        user_info.ind_type AS user_type, user_info.companySize AS company_size, open_answers_language AS language,
        answer.main_sentiment_en.type AS label, answer.main_sentiment_en.score
    FROM answers a
    JOIN current_cores c ON c.displayName = a.public_consultation_id
    WHERE answer.main_sentiment_en.type IS NOT NULL
)
SELECT grouping(kind, user_type, company_size, language)::INT AS rolled_up, kind, user_type, company_size, language,
    count(*) AS answers, count(DISTINCT _id) AS responses, count(*) FILTER (label = 'positive') AS positive_answers,
    count(*) FILTER (label = 'negative') AS negative_answers,
    CASE WHEN abs(avg(score)) <= 1e-12 THEN 0 ELSE avg(score) END AS mean_score
FROM labelled
GROUP BY CUBE (kind, user_type, company_size, language)
HAVING count(*) > 0
