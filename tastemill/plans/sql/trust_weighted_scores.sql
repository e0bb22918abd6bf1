WITH judged AS (
    SELECT movie_id, rating,
           rating IN (1, 5) AND n_before IS NOT NULL
               AND rated_on <= min(rated_on) OVER (PARTITION BY user_id) + 7 AS suspect
    FROM clean_ratings LEFT JOIN rating_spikes USING (movie_id, rated_on)
)
SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (suspect) AS n_suspect, avg(rating) AS plain_mean,
       sum(if(suspect, 1, 10) * rating) / sum(if(suspect, 1, 10)) AS trusted_mean
FROM judged
GROUP BY movie_id
