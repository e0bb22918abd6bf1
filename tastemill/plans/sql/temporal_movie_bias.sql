WITH train AS (
    SELECT movie_id, floor((rated_on - DATE '1999-01-01') / 30)::INT AS time_bin, rating - avg(rating) OVER () AS excess
    FROM holdout_split
    WHERE split = 'train'
), movies AS (
    SELECT movie_id, sum(excess) / (count(*) + 25) AS overall_bias FROM train GROUP BY movie_id
)
SELECT movie_id, time_bin, count(*) AS n_ratings, overall_bias,
       (sum(excess) + 50 * overall_bias) / (count(*) + 50) AS bin_bias
FROM train JOIN movies USING (movie_id)
GROUP BY movie_id, time_bin, overall_bias
