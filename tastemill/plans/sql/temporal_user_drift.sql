WITH train AS (
    SELECT movie_id, user_id, (rated_on - DATE '1999-01-01')::INT AS day_no, floor(day_no / 30)::INT AS time_bin,
           rating - avg(rating) OVER () AS excess, avg(day_no) OVER (PARTITION BY user_id) AS mean_day
    FROM holdout_split
    WHERE split = 'train'
)
SELECT user_id, count(*) AS n_ratings, sum(excess - bin_bias) / (count(*) + 10) AS user_bias,
       sum((day_no - mean_day) * (excess - bin_bias)) / (sum((day_no - mean_day) ** 2) + 500) AS slope,
       mean_day, min(day_no) AS first_day, max(day_no) AS last_day
FROM train JOIN temporal_movie_bias USING (movie_id, time_bin)
GROUP BY user_id, mean_day
