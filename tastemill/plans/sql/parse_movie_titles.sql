WITH fields AS (
    SELECT line_no, regexp_extract(trim(text, ' ' || chr(9) || chr(13)), '(?s)^([0-9]{1,18}),([^,]*),(.*)$',
                                   ['id', 'year', 'title']) AS field
    FROM catalog_text
    WHERE source = 'titles'
)
SELECT field.id::BIGINT AS movie_id,
       try_cast(regexp_extract(field.year, '^[0-9]{4}$') AS INT) AS release_year,
       field.title AS title, contains(field.title, ',') AS extra_commas
FROM fields
WHERE field.id <> ''
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
