-- Each consultation's ten leading keywords.
WITH current_statistics AS (
    SELECT DISTINCT ON (public_consultation_id, question_number) *
    FROM question_total_answers
    WHERE public_consultation_id IS NOT NULL AND question_number IS NOT NULL
    ORDER BY _id DESC
), keywords AS (
    SELECT public_consultation_id AS consultation_key, question_number, lower(trim(k.lemmatized, ' ')) AS keyword,
        k.lemma_count
    FROM current_statistics, unnest(total_answers.main_keywords_en) AS listed(k)
    WHERE trim(k.lemmatized, ' ') <> ''
), totals AS (
    SELECT consultation_key, keyword, coalesce(sum(lemma_count), 0)::BIGINT AS total_count,
        count(DISTINCT question_number) AS questions
    FROM keywords
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY consultation_key ORDER BY total_count DESC, keyword)::INT AS keyword_rank
FROM totals
QUALIFY keyword_rank <= 10
