WITH artists AS (
    SELECT field[1]::BIGINT AS artist_id, nullif(field[2], '') AS artist_name
    FROM (SELECT *, string_split(text, chr(9)) AS field FROM catalog_text WHERE source = 'artists')
    WHERE len(field) <= 4 AND regexp_full_match(field[1], '[0-9]{1,18}')
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT listener_id, artist_id, artist_name, weight FROM summed_plays JOIN artists USING (artist_id)
