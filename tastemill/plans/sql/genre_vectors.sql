-- One row per matched movie and genre, 1 if any of its matches sets the flag.
SELECT movie_id, genre::INT AS genre, max(flags[genre]) AS flag
FROM (SELECT *, unnest(generate_series(1, 19)) AS genre FROM title_genre_match)
GROUP BY movie_id, genre
