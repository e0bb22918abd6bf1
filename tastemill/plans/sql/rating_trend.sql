SELECT time_bin, DATE '1999-01-01' + 30 * time_bin AS bin_start, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       sum(sum(rating)) OVER (ORDER BY time_bin) / sum(count(*)) OVER (ORDER BY time_bin) AS running_mean
FROM (SELECT *, floor((rated_on - DATE '1999-01-01') / 30)::INT AS time_bin FROM clean_ratings)
GROUP BY time_bin
