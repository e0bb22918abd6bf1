-- The error of the three lowest rungs on every test rating.
SELECT trial, 'global_mean' AS model, user_id, user_count, rating - mu AS error
FROM bias_trials
WHERE split = 'test' AND setting = 1
UNION ALL
SELECT trial, ['static_bias', 'temporal_bias'][setting], user_id, user_count, rating - prediction
FROM bias_trials
WHERE split = 'test' AND setting <= 2
