SELECT movie_id, user_id, rating, rated_on,
       CASE WHEN split = 'test' THEN 'test'
            WHEN count(*) OVER (PARTITION BY user_id, split) >= 10
             AND row_number() OVER (PARTITION BY user_id, split ORDER BY rated_on DESC, movie_id DESC) <= 2
            THEN 'validation' ELSE 'fit' END AS split
FROM holdout_split
