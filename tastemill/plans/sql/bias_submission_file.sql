WITH answers AS (
    SELECT * FROM bias_answers WHERE file_name IS NOT NULL AND prediction IS NOT NULL
), lines AS (
    SELECT file_name, row_order, 0 AS part, movie_id || ':' AS line
    FROM answers
    QUALIFY movie_id IS DISTINCT FROM lag(movie_id) OVER (PARTITION BY file_name ORDER BY row_order)
    UNION ALL
    SELECT file_name, row_order, 1, printf('%.4f', prediction) FROM answers
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY row_order, part) AS line_no, line FROM lines
