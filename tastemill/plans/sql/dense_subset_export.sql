SELECT movie_id, user_id, rating
FROM clean_ratings JOIN movie_chart USING (movie_id)
WHERE place <= 2500
QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
