-- One analytics record per answer that has a core, a question and statistics.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer,
        generate_subscripts(questions_answers_list, 1)::INT AS answer_pos
    FROM responses
), current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), current_questions AS (
    SELECT DISTINCT ON (public_consultation_id, question_number) *
    FROM public_consultations
    WHERE public_consultation_id IS NOT NULL AND question_number IS NOT NULL
    ORDER BY _id DESC
), current_statistics AS (
    SELECT DISTINCT ON (public_consultation_id, question_number) *
    FROM question_total_answers
    WHERE public_consultation_id IS NOT NULL AND question_number IS NOT NULL
    ORDER BY _id DESC
)
SELECT a._id AS feedbackId, answer_pos, c.name AS consultationId, answer.question_number AS questionId,
    CASE WHEN q.is_open = 'true' THEN 'open' ELSE 'closed' END AS questionType,
    c.displayName AS alias, c.title, c.shortName, c.displayName, c.type, open_answers_language AS language,
    user_info.ind_type AS userType, user_info.companySize, c.startDate, c.endDate,
    CASE WHEN c.type = 'OPC_LAUNCHED' THEN 'EUSurvey' ELSE 'BRP' END AS kind, c.units,
    {
        'sentiment': {
            'finalSentiment': answer.main_sentiment_en.type, 'sentimentScore': answer.main_sentiment_en.score
        },
        'mainSentences': total_answers.main_sentences_edmundson_classical,
        'keyPhrase': {
            'rank': [k.lemma_count FOR k IN total_answers.main_keywords_en],
            'text': [k.lemmatized FOR k IN total_answers.main_keywords_en]
        },
        'mainEntities': {
            'score': [e.score FOR e IN total_answers.main_entities_en],
            'type': [e.type FOR e IN total_answers.main_entities_en],
            'text': [e.text FOR e IN total_answers.main_entities_en]
        }
    } AS openQueStats,
    coalesce([o FOR o IN c.owners IF o IS NOT NULL], []) AS authors
FROM answers a
JOIN current_cores c ON c.displayName = a.public_consultation_id
JOIN current_questions q
    ON q.public_consultation_id = a.public_consultation_id AND q.question_number = answer.question_number
JOIN current_statistics t ON t.public_consultation_id = c.displayName AND t.question_number = q.question_number
