SELECT file_name, line_no, movie_id, user_id, rating, rated_on
FROM rating_blocks
WHERE well_formed AND movie_id IS NOT NULL
