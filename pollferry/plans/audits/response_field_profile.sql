-- Nulls, blanks, variety and length of each text field of the responses.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), answers AS (
    SELECT *, unnest(questions_answers_list) AS answer
    FROM responses
), fields(field_path, texts) AS (
    SELECT 'public_consultation_id', list(public_consultation_id) FROM responses
    UNION ALL SELECT 'open_answers_language', list(open_answers_language) FROM responses
    UNION ALL SELECT 'user_info.name', list(user_info.name) FROM responses
    UNION ALL SELECT 'user_info.surname', list(user_info.surname) FROM responses
    UNION ALL SELECT 'user_info.email', list(user_info.email) FROM responses
    UNION ALL SELECT 'user_info.ind_type', list(user_info.ind_type) FROM responses
    UNION ALL SELECT 'user_info.companySize', list(user_info.companySize) FROM responses
    UNION ALL SELECT 'user_info.countries', list(user_info.countries) FROM responses
    UNION ALL SELECT 'questions_answers_list.question_number', list(answer.question_number) FROM answers
    UNION ALL SELECT 'questions_answers_list.answer_text', list(answer.answer_text) FROM answers
    UNION ALL SELECT 'questions_answers_list.nameAttachment', list(answer.nameAttachment) FROM answers
    UNION ALL SELECT 'questions_answers_list.translated_answer', list(answer.translated_answer) FROM answers
    UNION ALL SELECT 'questions_answers_list.source_language', list(answer.source_language) FROM answers
    UNION ALL SELECT 'questions_answers_list.group', list(answer."group") FROM answers
    UNION ALL SELECT 'questions_answers_list.main_sentiment_en.type', list(answer.main_sentiment_en.type) FROM answers
)
SELECT field_path, coalesce(len(texts), 0) AS value_count,
    coalesce(len([1 FOR t IN texts IF t IS NULL]), 0) AS null_count,
    coalesce(len([1 FOR t IN texts IF trim(t, ' ') = '']), 0) AS blank_count,
    coalesce(len(list_distinct(texts)), 0) AS distinct_count,
    list_max([length(t) FOR t IN texts])::INT AS max_length
FROM fields
