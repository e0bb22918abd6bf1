-- Every line of the pair files with the movie of its block and, if it has the right form, its fields.
WITH trimmed AS (
    SELECT file_name, line_no, trim(line, ' ' || chr(9) || chr(13)) AS text FROM request_lines
), headed AS (
    SELECT *, last_value(CASE WHEN text LIKE '%:' THEN text END IGNORE NULLS)
                  OVER (PARTITION BY file_name ORDER BY line_no) AS header,
           try_cast(split_part(text, ',', 2) AS DATE) AS requested_on
    FROM trimmed
)
SELECT file_name, line_no, text, requested_on,
       CASE WHEN starts_with(file_name, 'holdout') THEN regexp_full_match(text, '[0-9]{1,18}')
            ELSE regexp_full_match(text, '[0-9]{1,18},[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND coalesce(year(requested_on) > 0, false) END AS well_formed,
       try_cast(regexp_extract(header, '^([0-9]{1,18}):$', 1) AS BIGINT) AS movie_id,
       try_cast(split_part(text, ',', 1) AS BIGINT) AS user_id
FROM headed
