SELECT movie_id, floor((rated_on - DATE '1999-01-01') / 30)::INT AS time_bin, count(*) AS n_ratings,
       sum(rating)::BIGINT AS rating_sum, avg(rating) AS mean_rating
FROM usable_submissions
GROUP BY ALL
