-- Every prediction of every bias setting, in each trial: a choice of the ratings to fit on and to score.
WITH trials AS (
    SELECT 'all' AS trial, * REPLACE (if(split = 'train', 'fit', split) AS split) FROM holdout_split
    UNION ALL
    SELECT 'file_' || CASE WHEN movie_id <= 4499 THEN 1 WHEN movie_id <= 9210 THEN 2
                           WHEN movie_id <= 13367 THEN 3 ELSE 4 END,
           * REPLACE (if(split = 'train', 'fit', split) AS split)
    FROM holdout_split
    WHERE movie_id BETWEEN 1 AND 17770
    UNION ALL
    SELECT 'time', * FROM recency_split
    UNION ALL
    SELECT 'random', movie_id, user_id, rating, rated_on,
           CASE WHEN split = 'test' THEN 'test' WHEN in_slice THEN 'validation' ELSE 'fit' END
    FROM holdout_split JOIN random_split_and_folds USING (movie_id, user_id, rating)
), centred AS (
    SELECT *, rated_on - DATE '1999-01-01' AS day_no, if(split = 'fit', day_no, NULL) AS fit_day,
           avg(rating) FILTER (split = 'fit') OVER (PARTITION BY trial) AS mu,
           if(split = 'fit', rating - mu, NULL) AS excess
    FROM trials
), summed AS (
    SELECT *, coalesce(sum(excess) OVER movie, 0) / (count(excess) OVER movie + 25) AS overall_bias,
           coalesce(sum(excess) OVER bin, 0) AS bin_sum, count(excess) OVER bin AS bin_count,
           count(excess) OVER rater AS user_count, avg(fit_day) OVER rater AS mean_day,
           least(greatest(day_no, min(fit_day) OVER rater), max(fit_day) OVER rater) AS known_day
    FROM centred
    WINDOW movie AS (PARTITION BY trial, movie_id), bin AS (PARTITION BY trial, movie_id, floor(day_no / 30)),
           rater AS (PARTITION BY trial, user_id)
), movie_terms AS (
    SELECT *, coalesce((bin_sum + lambda_bin * overall_bias) / (bin_count + lambda_bin), overall_bias) AS movie_term
    FROM (SELECT *, unnest(generate_series(1, 10))::INT AS setting FROM summed) JOIN bias_settings USING (setting)
), user_terms AS (
    SELECT trial, setting, user_id, sum(excess - movie_term) / (count(*) + 10) AS user_bias,
           sum((day_no - mean_day) * (excess - movie_term)) / (sum((day_no - mean_day) ** 2) + lambda_drift) AS slope
    FROM movie_terms
    WHERE split = 'fit'
    GROUP BY trial, setting, user_id, lambda_drift
)
SELECT trial, setting, movie_id, user_id, split, rating, user_count, mu,
       mu + movie_term + coalesce(user_bias, 0) + coalesce(slope * (known_day - mean_day), 0) AS bias_pred,
       if(mu IS NULL, NULL, least(greatest(bias_pred, 1), 5)) AS prediction
FROM movie_terms LEFT JOIN user_terms USING (trial, setting, user_id)
