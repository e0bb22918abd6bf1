WITH scored AS (
    SELECT rating, is_test, (SELECT max(global_mean) FROM plain_bias_model) AS mu,
           coalesce(u.bias, 0) + coalesce(m.bias, 0) AS biases
    FROM random_split_and_folds
    LEFT JOIN plain_bias_model AS u ON u.side = 'user' AND u.entity_id = user_id
    LEFT JOIN plain_bias_model AS m ON m.side = 'movie' AND m.entity_id = movie_id
), errors AS (
    SELECT method, is_test, if(mu IS NULL, NULL, rating - least(greatest(mu + weight * biases, 1), 5)) AS error
    FROM (VALUES ('raw_average', 0), ('baseline', 1)) AS methods(method, weight) LEFT JOIN scored ON true
), totals AS (
    SELECT method, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
           sqrt(avg(error ** 2) FILTER (NOT is_test)) AS train_rmse, sqrt(avg(error ** 2) FILTER (is_test)) AS test_rmse
    FROM errors
    GROUP BY method
)
SELECT *, 100 - 100 * test_rmse / (SELECT nullif(test_rmse, 0) FROM totals WHERE method = 'raw_average')
              AS improvement_pct
FROM totals
