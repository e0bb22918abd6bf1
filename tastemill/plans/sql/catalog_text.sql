-- The lines of the three catalogs, decoded from ISO-8859-1, in which every byte is its own code point.
WITH raw AS (
    SELECT 'titles' AS source, NULL AS file_name, line_no, raw_line FROM title_lines
    UNION ALL SELECT 'genres', NULL, line_no, raw_line FROM genre_lines
    UNION ALL SELECT 'artists', file_name, line_no, raw_line FROM artist_lines
), decoded AS (
    SELECT *, list_transform(regexp_extract_all(hex(raw_line), '..'), lambda byte: chr(('0x' || byte)::INT)) AS letters
    FROM raw
)
SELECT source, file_name, line_no, rtrim(coalesce(array_to_string(letters, ''), ''), chr(13)) AS text FROM decoded
