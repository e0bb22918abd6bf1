SELECT movie_id, user_id, rating, rated_on, if(listed, 'test', 'train') AS split
FROM clean_ratings
LEFT JOIN (SELECT DISTINCT movie_id, user_id, true AS listed FROM holdout_pairs) USING (movie_id, user_id)
