SELECT logged_at::DATE AS logged_on, count(*) AS n_scored, count(*) FILTER (cold_user) AS n_cold_user,
       count(*) FILTER (cold_movie) AS n_cold_movie, sqrt(avg((rating - prediction) ** 2)) AS rmse,
       avg(abs(rating - prediction)) AS mae
FROM bias_answers
WHERE logged_at IS NOT NULL
GROUP BY ALL
