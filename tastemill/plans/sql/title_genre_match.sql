WITH movies AS (
    SELECT *, regexp_replace(lower(title), '[\s\x0b\x1c-\x1f\x85\xa0]', ' ', 'g') AS spaced FROM parse_movie_titles
)
SELECT movie_id, line_no AS genre_line_no, title_norm, entry.release_year, flags
FROM movies
JOIN parse_genre_catalog AS entry
  ON title_norm = trim(regexp_replace(regexp_replace(spaced, '[^\pL\pN_ ]', '', 'g'), ' +', ' ', 'g'))
 AND entry.release_year IS NOT DISTINCT FROM movies.release_year
