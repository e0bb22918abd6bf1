WITH busiest AS (
    SELECT user_id
    FROM clean_ratings SEMI JOIN genre_vectors USING (movie_id)
    GROUP BY user_id
    ORDER BY count(*) DESC, user_id
    LIMIT 1
)
SELECT 'top_rated' AS list_name, row_number() OVER (ORDER BY rating DESC, movie_id)::INT AS place,
       user_id, movie_id, title, rating::DOUBLE AS score
FROM busiest JOIN clean_ratings USING (user_id) LEFT JOIN parse_movie_titles USING (movie_id)
QUALIFY place <= 5
UNION ALL
SELECT 'recommended', place, user_id, movie_id, title, similarity
FROM busiest JOIN content_recommendations USING (user_id)
