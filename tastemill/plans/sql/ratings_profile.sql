SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       min(rated_on) AS first_date, max(rated_on) AS last_date,
       1 - nullif(n_ratings, 0) / (n_users * n_movies) AS sparsity,
       nullif(n_ratings, 0) / n_users AS ratings_per_user,
       nullif(n_ratings, 0) / n_movies AS ratings_per_movie,
       avg(rating) AS mean_rating,
       count(*) FILTER (rated_on IS NULL) AS n_undated,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS n_off_scale,
       n_ratings - count(DISTINCT (movie_id, user_id)) AS n_repeats
FROM movie_ratings
