WITH fields AS (
    SELECT line_no, string_split(text, '|') AS field FROM catalog_text WHERE source = 'genres'
), named AS (
    SELECT *, regexp_replace(field[2], '[\s\x0b\x1c-\x1f\x85\xa0]', ' ', 'g') AS spaced,
           regexp_replace(spaced, '\([0-9]{4}\) *$', '') AS name
    FROM fields
    WHERE len(list_filter(field[6:24], lambda flag: flag IN ('0', '1'))) = 19
)
SELECT line_no,
       trim(regexp_replace(regexp_replace(lower(name), '[^\pL\pN_ ]', '', 'g'), ' +', ' ', 'g')) AS title_norm,
       try_cast(regexp_extract(field[2], '\(([0-9]{4})\)', 1) AS INT) AS release_year,
       field[6:24]::INT[] AS flags
FROM named
