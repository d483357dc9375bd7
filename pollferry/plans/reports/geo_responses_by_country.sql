-- Each consultation's responses per country, with that country's most frequent point.
WITH responses AS (
    SELECT DISTINCT ON (_id) * FROM user_total_answers
), places AS (
    SELECT public_consultation_id AS consultation_key,
        (try_cast(user_info.countries AS JSON) ->> '$.country') AS country,
        try_cast(user_info.countries AS JSON) -> '$.geometry.coordinates[*]' AS point
    FROM responses
    WHERE public_consultation_id IS NOT NULL
), votes AS (
    SELECT country, try_cast(point[1] AS DOUBLE) AS longitude, try_cast(point[2] AS DOUBLE) AS latitude, count(*) AS n
    FROM places
    WHERE [json_type(p) IN ('DOUBLE', 'BIGINT', 'UBIGINT') FOR p IN point] = [true, true]
    GROUP BY ALL
), points AS (
    SELECT DISTINCT ON (country) * FROM votes ORDER BY n DESC, longitude, latitude
), counts AS (
    SELECT consultation_key, country, count(*) AS responses FROM places GROUP BY ALL
)
SELECT counts.*, responses / sum(responses) OVER (PARTITION BY consultation_key) AS share, longitude, latitude
FROM counts LEFT JOIN points USING (country)
