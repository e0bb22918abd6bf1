-- What the time-aware model of the train ratings says to each request and to each distinct usable submission.
WITH questions AS (
    SELECT file_name, row_order, movie_id, user_id, requested_on AS asked_for
    FROM parse_pair_files
    WHERE requested_on IS NOT NULL
    UNION ALL BY NAME
    SELECT movie_id, user_id, rated_on AS asked_for, rating, logged_at FROM usable_submissions
), dated AS (
    SELECT *, asked_for - DATE '1999-01-01' AS day_no, floor(day_no / 30)::INT AS time_bin,
           (SELECT avg(rating) FROM holdout_split WHERE split = 'train') AS mu
    FROM questions
)
SELECT dated.*, user_bias IS NULL AS cold_user, movies.overall_bias IS NULL AS cold_movie,
       mu + coalesce(bin_bias, movies.overall_bias, 0)
          + coalesce(user_bias + slope * (least(greatest(day_no, first_day), last_day) - mean_day), 0) AS bias_pred,
       if(mu IS NULL, NULL, least(greatest(bias_pred, 1), 5)) AS prediction
FROM dated
LEFT JOIN (SELECT movie_id, max(overall_bias) AS overall_bias FROM temporal_movie_bias GROUP BY ALL) AS movies
    USING (movie_id)
LEFT JOIN temporal_movie_bias USING (movie_id, time_bin)
LEFT JOIN temporal_user_drift USING (user_id)
