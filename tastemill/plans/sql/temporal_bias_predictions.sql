SELECT movie_id, user_id, if(split = 'fit', 'train', split) AS split, rating, bias_pred, prediction,
       rating - bias_pred AS residual
FROM bias_trials
WHERE trial = 'all' AND setting = 2
