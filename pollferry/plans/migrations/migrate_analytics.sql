-- One analytics record per core, owner, link, question, statistics row and answer.
WITH answers AS (
    SELECT *, unnest(questions_answers_list) AS answer FROM user_total_answers
), owned_links AS (
    SELECT c.*, owner FROM cores c, unnest(c.owners) AS o(owner), unnest(c.links) AS l(link)
)
SELECT c.name AS consultationId, answer.question_number AS questionId,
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
    {'name': owner} AS author
FROM answers a
JOIN owned_links c ON c.displayName = a.public_consultation_id
JOIN public_consultations q ON q.public_consultation_id = c.displayName
JOIN question_total_answers t ON t.public_consultation_id = c.displayName
