SELECT model, CASE WHEN user_count = 0 THEN 0 WHEN user_count < 10 THEN 1 WHEN user_count < 30 THEN 10 ELSE 30 END
                  AS min_ratings,
       count(DISTINCT user_id) AS n_users, count(*) AS n_scored, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM bias_rung_errors
WHERE trial = 'all'
GROUP BY ALL
