-- Each user's test movies in the order of each bias setting's predictions.
SELECT setting, user_id, movie_id, rating, prediction, rating >= 4 AS relevant,
       row_number() OVER (PARTITION BY setting, user_id ORDER BY round(prediction, 9) DESC, movie_id) AS place
FROM bias_trials
WHERE trial = 'all' AND split = 'test'
