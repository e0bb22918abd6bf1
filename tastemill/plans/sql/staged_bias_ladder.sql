WITH stages AS (
    SELECT stage, (SELECT count(*) FROM bias_trials WHERE trial = stage AND setting = 1 AND split = 'fit') AS n_train,
           unnest(['global_mean', 'static_bias', 'temporal_bias']) AS model
    FROM (SELECT unnest(['file_1', 'file_2', 'file_3', 'file_4', 'all']) AS stage)
)
SELECT stage, stages.model, n_train, count(user_id) AS n_test, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM stages LEFT JOIN bias_rung_errors AS errors ON trial = stage AND errors.model = stages.model
GROUP BY ALL
