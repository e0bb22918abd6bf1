SELECT row_number() OVER (ORDER BY file_name, line_no) AS place, movie_id, user_id, rating
FROM convert_rating_files
QUALIFY place <= 500000
