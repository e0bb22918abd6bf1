WITH counted AS (
    SELECT coalesce(file_name, 'ALL') AS file_name,
           count(*) FILTER (accepted) AS n_ratings,
           count(DISTINCT user_id) FILTER (accepted) AS n_users,
           count(DISTINCT movie_id) AS n_movies,
           min(rated_on) FILTER (accepted) AS first_date,
           max(rated_on) FILTER (accepted) AS last_date
    FROM (SELECT *, well_formed AND movie_id IS NOT NULL AS accepted FROM rating_blocks)
    GROUP BY ROLLUP (file_name)
)
SELECT *, 1 - nullif(n_ratings, 0) / (n_users * n_movies) AS sparsity,
       nullif(n_ratings, 0) / n_users AS ratings_per_user,
       nullif(n_ratings, 0) / n_movies AS ratings_per_movie
FROM counted
