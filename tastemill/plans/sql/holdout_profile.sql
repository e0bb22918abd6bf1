WITH train AS (
    SELECT * FROM holdout_split WHERE split = 'train'
), test AS (
    SELECT user_id, user_id NOT IN (SELECT user_id FROM train) AS cold_user,
           movie_id NOT IN (SELECT movie_id FROM train) AS cold_movie
    FROM holdout_split
    WHERE split = 'test'
), listed AS (
    SELECT DISTINCT movie_id, user_id FROM holdout_pairs
)
SELECT (SELECT count(*) FROM listed) AS n_listed,
       (SELECT count(*) FROM listed ANTI JOIN clean_ratings USING (movie_id, user_id)) AS n_unmatched,
       (SELECT count(*) FROM train) AS n_train, count(*) AS n_test, count(DISTINCT user_id) AS n_test_users,
       (SELECT median(n) FROM (SELECT count(*) AS n FROM test GROUP BY user_id)) AS median_per_user,
       count(*) FILTER (cold_user) AS n_cold_user, count(*) FILTER (cold_movie) AS n_cold_movie,
       count(*) FILTER (cold_user OR cold_movie) AS n_dropped, n_dropped / greatest(n_test, 1) AS drop_rate
FROM test
