SELECT trial AS design, count(*) FILTER (split = 'fit') AS n_fit,
       count(*) FILTER (split = 'validation') AS n_validation, setting AS chosen_setting, rmse AS validation_rmse,
       sqrt(avg((rating - prediction) ** 2) FILTER (split = 'test')) AS test_rmse, test_rmse - rmse AS gap
FROM bias_sweeps LEFT JOIN bias_trials USING (trial, setting)
WHERE chosen
GROUP BY trial, setting, rmse
