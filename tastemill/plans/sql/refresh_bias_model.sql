WITH ratings AS (
    SELECT *, avg(rating) OVER () AS global_mean FROM merge_rating_feed
), movies AS (
    SELECT movie_id, count(*) AS n_ratings, sum(rating - global_mean) / (count(*) + 25) AS bias, global_mean
    FROM ratings
    GROUP BY ALL
)
SELECT 'movie' AS side, movie_id AS entity_id, n_ratings, bias, global_mean FROM movies
UNION ALL
SELECT 'user', user_id, count(*), sum(rating - global_mean - bias) / (count(*) + 10), global_mean
FROM ratings JOIN movies USING (movie_id, global_mean)
GROUP BY ALL
