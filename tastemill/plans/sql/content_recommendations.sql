WITH movies AS (
    SELECT movie_id, list(flag::DOUBLE ORDER BY genre) AS vector, sqrt(sum(flag)) AS norm
    FROM genre_vectors
    GROUP BY ALL
), tastes AS (
    SELECT user_id, genre, sum(rating * flag) / sum(rating) AS affinity
    FROM clean_ratings JOIN genre_vectors USING (movie_id)
    GROUP BY ALL
), users AS (
    SELECT user_id, list(affinity ORDER BY genre) AS vector, sqrt(sum(affinity ** 2)) AS norm FROM tastes GROUP BY ALL
), scored AS (
    SELECT user_id, movie_id,
           coalesce(list_dot_product(users.vector, movies.vector) / nullif(users.norm * movies.norm, 0), 0)
               AS similarity
    FROM users, movies
), lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, movie_id)::INT AS place
    FROM scored ANTI JOIN clean_ratings USING (user_id, movie_id)
    QUALIFY place <= 10
)
SELECT user_id, place, movie_id, title, similarity FROM lists JOIN parse_movie_titles USING (movie_id)
