WITH busy_days AS (
    SELECT movie_id, rated_on, count(*) AS n_ratings, count(*) FILTER (rating = 1) AS n_one_star,
           avg(rating) AS mean_rating
    FROM clean_ratings
    GROUP BY ALL
    HAVING n_ratings >= 10
)
SELECT busy.movie_id, busy.rated_on, n_ratings, count(earlier.rating) AS n_before, n_one_star, mean_rating
FROM busy_days AS busy
LEFT JOIN clean_ratings AS earlier
       ON earlier.movie_id = busy.movie_id AND earlier.rated_on BETWEEN busy.rated_on - 30 AND busy.rated_on - 1
GROUP BY ALL
HAVING 6 * n_ratings > n_before
