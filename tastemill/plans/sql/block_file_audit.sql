WITH lines AS (
    SELECT 'rating_lines' AS source_table, file_name, text, movie_id, well_formed FROM rating_blocks
    UNION ALL
    SELECT 'request_lines', file_name, text, movie_id, well_formed FROM request_blocks
)
SELECT source_table, file_name, count(*) AS n_lines,
       count(*) FILTER (text = '') AS n_empty,
       count(*) FILTER (text LIKE '%:' AND movie_id IS NOT NULL) AS n_headers,
       count(*) FILTER (text LIKE '%:' AND movie_id IS NULL) AS n_bad_headers,
       count(*) FILTER (text <> '' AND text NOT LIKE '%:' AND movie_id IS NULL) AS n_no_movie,
       count(*) FILTER (text <> '' AND text NOT LIKE '%:' AND movie_id IS NOT NULL AND NOT well_formed) AS n_malformed,
       count(*) FILTER (movie_id IS NOT NULL AND well_formed) AS n_accepted,
       count(DISTINCT movie_id) AS n_movies
FROM lines
GROUP BY ALL
