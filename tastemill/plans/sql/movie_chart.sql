SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS place, movie_id,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM clean_ratings
GROUP BY movie_id
