WITH ratings AS (
    SELECT movie_id, user_id, rating, rated_on, if(listed, 'evaluate', 'split') AS stage
    FROM convert_rating_files
    LEFT JOIN (SELECT DISTINCT movie_id, user_id, true AS listed FROM parse_pair_files WHERE requested_on IS NULL)
        USING (movie_id, user_id)
    QUALIFY row_number() OVER (PARTITION BY movie_id, user_id ORDER BY rated_on DESC, rating DESC) = 1
), centred AS (
    SELECT *, rated_on - DATE '1999-01-01' AS day_no, if(stage = 'split', day_no, NULL) AS train_day,
           avg(rating) FILTER (stage = 'split') OVER () AS mu, if(stage = 'split', rating - mu, NULL) AS excess
    FROM (SELECT * FROM ratings
          UNION ALL
          SELECT movie_id, user_id, NULL, requested_on, 'submit' FROM parse_pair_files WHERE requested_on IS NOT NULL)
), movie_terms AS (
    SELECT *, coalesce(sum(excess) OVER movie, 0) / (count(excess) OVER movie + 25) AS overall_bias,
           (coalesce(sum(excess) OVER bin, 0) + 50 * overall_bias) / (count(excess) OVER bin + 50) AS movie_term,
           avg(train_day) OVER (PARTITION BY user_id) AS mean_day
    FROM centred
    WINDOW movie AS (PARTITION BY movie_id), bin AS (PARTITION BY movie_id, floor(day_no / 30))
), scored AS (
    SELECT stage, rating, sum(excess - movie_term) OVER rater / (count(excess) OVER rater + 10) AS user_bias,
           sum((train_day - mean_day) * (excess - movie_term)) OVER rater
               / (sum((train_day - mean_day) ** 2) OVER rater + 500) AS slope,
           least(greatest(day_no, min(train_day) OVER rater), max(train_day) OVER rater) AS known_day,
           mu + movie_term + coalesce(user_bias + slope * (known_day - mean_day), 0) AS bias_pred,
           if(mu IS NULL OR stage = 'split', NULL, least(greatest(bias_pred, 1), 5)) AS prediction
    FROM movie_terms
    WINDOW rater AS (PARTITION BY user_id)
)
SELECT stages.stage, count(scored.stage) AS n_rows, avg(prediction) AS mean_prediction,
       sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM (SELECT unnest(['split', 'evaluate', 'submit']) AS stage) AS stages LEFT JOIN scored ON scored.stage = stages.stage
GROUP BY stages.stage
UNION ALL
SELECT 'convert', count(*), NULL, NULL FROM convert_rating_files
UNION ALL
SELECT 'fit', count(DISTINCT user_id), NULL, NULL FROM ratings WHERE stage = 'split'
