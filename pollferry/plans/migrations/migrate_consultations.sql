-- One consultation record per core, owner, set, question and answer.
WITH answers AS (
    SELECT *, unnest(questions_answers_list) AS answer FROM user_total_answers
), owned_groups AS (
    SELECT c.*, owner, page."order" AS group_id FROM cores c, unnest(c.owners) AS o(owner), unnest(c.sets) AS s(page)
)
SELECT c.name AS consultationId, c.displayName AS alias, c.title, c.shortName, c.type, c.startDate, c.endDate,
    c.modifiedDate, CASE WHEN c.type = 'OPC_LAUNCHED' THEN 'EUSurvey' ELSE 'BRP' END AS kind,
    c.units, c.totalFeedbacks, c.feedbackStatus AS status, {'name': owner} AS author,
    {
        'id': group_id,
        'type': CASE WHEN len(c.sets) = 1 THEN 'section' WHEN q.is_open = 'true' THEN 'open' ELSE 'close' END,
        'questions': {
            'id': c.displayName || '_' || answer.question_number,
            'text': q.question_text,
            'order': 'question_number',
            'type': CASE WHEN q.is_open = 'true' THEN 'open' ELSE 'close' END,
            'answers': {'text': answer.answer_text}
        }
    } AS "groups",
    {'uploadedBy': 'BATCH'} AS audit
FROM answers a
JOIN owned_groups c ON c.displayName = a.public_consultation_id
JOIN public_consultations q ON q.public_consultation_id = c.displayName
