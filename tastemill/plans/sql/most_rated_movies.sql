SELECT place, movie_id, coalesce(title, movie_id::VARCHAR) AS title, n_ratings, mean_rating
FROM movie_chart LEFT JOIN parse_movie_titles USING (movie_id)
WHERE place <= 500
