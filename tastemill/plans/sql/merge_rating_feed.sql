SELECT movie_id, user_id, rating, rated_on,
       CASE WHEN feed_id IS NULL THEN 'stored'
            WHEN count(n_versions) OVER (PARTITION BY movie_id, user_id) > 0 THEN 'updated'
            ELSE 'inserted' END AS origin
FROM (SELECT * FROM clean_ratings UNION ALL BY NAME SELECT * FROM usable_submissions)
QUALIFY row_number() OVER (PARTITION BY movie_id, user_id
                           ORDER BY rated_on DESC, logged_at DESC NULLS LAST, feed_id DESC) = 1
