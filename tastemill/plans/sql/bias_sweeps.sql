-- The validation scores of all settings, and the choice among them, for both validation designs.
WITH scores AS (
    SELECT trial, setting, lambda_bin, lambda_drift, count(prediction) AS n_scored,
           sqrt(avg((rating - prediction) ** 2)) AS rmse, avg(abs(rating - prediction)) AS mae
    FROM (SELECT *, unnest(['time', 'random']) AS trial FROM bias_settings)
    LEFT JOIN (SELECT * FROM bias_trials WHERE split = 'validation') USING (trial, setting)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY trial ORDER BY round(rmse, 9), setting) = 1 AS chosen FROM scores
