SELECT user_id, genre, sum(flag)::BIGINT AS n_movies, sum(rating * flag) / sum(rating) AS affinity
FROM clean_ratings JOIN genre_vectors USING (movie_id)
GROUP BY ALL
HAVING n_movies > 0
