SELECT file_name, movie_id, count(*) AS n_ratings, sum(rating)::BIGINT AS rating_sum,
       min(rated_on) AS first_date, max(rated_on) AS last_date
FROM convert_rating_files
GROUP BY ALL
