WITH pairs AS (
    SELECT split, rating, max(bias_pred) FILTER (setting = 1) AS s, max(bias_pred) FILTER (setting = 2) AS t
    FROM bias_trials
    WHERE trial = 'time'
    GROUP BY movie_id, user_id, split, rating
), weights AS (
    SELECT count(*) AS n_validation, var_pop(s) * var_pop(t) - covar_pop(s, t) ** 2 AS determinant,
           if(determinant > 1e-14, determinant, NULL) AS divisor,
           (covar_pop(s, rating) * var_pop(t) - covar_pop(t, rating) * covar_pop(s, t)) / divisor AS w_static,
           (covar_pop(t, rating) * var_pop(s) - covar_pop(s, rating) * covar_pop(s, t)) / divisor AS w_temporal,
           avg(rating) - w_static * avg(s) - w_temporal * avg(t) AS intercept
    FROM pairs
    WHERE split = 'validation'
), scored AS (
    SELECT *, list_transform([s, t, intercept + w_static * s + w_temporal * t],
                             lambda p: if(p IS NULL, NULL, rating - least(greatest(p, 1), 5))) AS error
    FROM weights LEFT JOIN pairs ON split = 'test'
)
SELECT intercept, w_static, w_temporal, n_validation, count(rating) AS n_test,
       sqrt(avg(error[1] ** 2)) AS static_rmse, sqrt(avg(error[2] ** 2)) AS temporal_rmse,
       sqrt(avg(error[3] ** 2)) AS blend_rmse, avg(abs(error[3])) AS blend_mae
FROM scored
GROUP BY ALL
