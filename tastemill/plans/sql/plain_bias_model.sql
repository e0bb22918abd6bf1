WITH train AS (
    SELECT *, avg(rating) OVER () AS global_mean, avg(rating) OVER (PARTITION BY user_id) AS user_mean
    FROM random_split_and_folds
    WHERE NOT is_test
)
SELECT 'user' AS side, user_id AS entity_id, count(*) AS n_ratings, avg(rating) - global_mean AS bias, global_mean
FROM train GROUP BY user_id, global_mean
UNION ALL
SELECT 'movie', movie_id, count(*), avg(rating - user_mean), global_mean FROM train GROUP BY movie_id, global_mean
