-- Every line of the rating files with the movie of its block and, if it has the right form, its fields.
WITH trimmed AS (
    SELECT file_name, line_no, trim(line, ' ' || chr(9) || chr(13)) AS text FROM rating_lines
), headed AS (
    SELECT *, last_value(CASE WHEN text LIKE '%:' THEN text END IGNORE NULLS)
                  OVER (PARTITION BY file_name ORDER BY line_no) AS header,
           regexp_full_match(text, '[0-9]{1,18},[1-5],[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND coalesce(year(try_cast(split_part(text, ',', 3) AS DATE)) > 0, false) AS well_formed
    FROM trimmed
)
SELECT file_name, line_no, text, well_formed,
       try_cast(regexp_extract(header, '^([0-9]{1,18}):$', 1) AS BIGINT) AS movie_id,
       try_cast(split_part(text, ',', 1) AS BIGINT) AS user_id,
       try_cast(split_part(text, ',', 2) AS TINYINT) AS rating,
       try_cast(split_part(text, ',', 3) AS DATE) AS rated_on
FROM headed
