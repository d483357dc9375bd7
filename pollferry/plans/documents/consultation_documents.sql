-- One nested document per consultation.
WITH current_cores AS (
    SELECT DISTINCT ON (displayName) * FROM cores WHERE displayName IS NOT NULL ORDER BY _id DESC
), current_questions AS (
    SELECT DISTINCT ON (public_consultation_id, question_number) *
    FROM public_consultations
    WHERE public_consultation_id IS NOT NULL AND question_number IS NOT NULL
    ORDER BY _id DESC
), placed_sets AS (
    SELECT displayName, unnest(sets) AS page, generate_subscripts(sets, 1) AS place FROM current_cores
), listings AS (
    SELECT displayName, place, unnest(page.questions) AS number, generate_subscripts(page.questions, 1) AS turn
    FROM placed_sets
), entries AS (
    SELECT displayName, place, list({
        'id': displayName || '_' || q.question_number,
        'text': q.question_text,
        'order': q.question_number,
        'type': CASE WHEN q.is_open = 'true' THEN 'open' ELSE 'close' END
    } ORDER BY turn) AS questions
    FROM listings
    JOIN current_questions q ON q.public_consultation_id = displayName AND q.question_number = number::VARCHAR
    GROUP BY ALL
), grouped AS (
    SELECT displayName,
        list({'id': page."order", 'questions': coalesce(questions, [])} ORDER BY page."order" NULLS LAST, place)
            AS nested
    FROM placed_sets LEFT JOIN entries USING (displayName, place)
    WHERE page IS NOT NULL
    GROUP BY ALL
)
SELECT displayName AS alias, name AS consultationId, title, feedbackStatus AS status,
    CASE WHEN type = 'OPC_LAUNCHED' THEN 'EUSurvey' ELSE 'BRP' END AS kind, 'BATCH' AS uploadedBy,
    coalesce(list_filter(owners, lambda o, i: o IS NOT NULL AND list_position(owners, o) = i), []) AS authors,
    coalesce(nested, []) AS "groups"
FROM current_cores LEFT JOIN grouped USING (displayName)
