WITH errors AS (
    SELECT setting, sqrt(avg((rating - prediction) ** 2)) AS rmse
    FROM bias_settings LEFT JOIN ranked_test_ratings USING (setting)
    GROUP BY setting
), quality AS (
    SELECT errors.setting, rmse, avg(hits / least(k, n_rated)) AS precision_at_10,
           avg(hits / nullif(n_relevant, 0)) AS recall_at_10,
           2 * precision_at_10 * recall_at_10 / if(recall_at_10 = 0, 1, precision_at_10 + recall_at_10) AS f1_at_10
    FROM errors LEFT JOIN hits_per_user AS users ON users.setting = errors.setting AND k = 10 AND rmse IS NOT NULL
    GROUP BY errors.setting, rmse
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), setting)::INT AS rmse_place,
       row_number() OVER (ORDER BY round(precision_at_10, 9) DESC, setting)::INT AS precision_place,
       rmse_place = precision_place AS agrees
FROM quality
