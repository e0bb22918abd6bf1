SELECT movie_id, user_id, rating, rated_on, count(*) OVER (PARTITION BY movie_id, user_id) AS n_versions
FROM movie_ratings
WHERE rating BETWEEN 1 AND 5 AND rated_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id, user_id ORDER BY rated_on DESC, rating DESC) = 1
