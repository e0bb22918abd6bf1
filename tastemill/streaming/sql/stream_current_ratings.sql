SELECT movie_id, user_id, rating, rated_on, feed_id
FROM usable_submissions
QUALIFY row_number() OVER (PARTITION BY movie_id, user_id ORDER BY rated_on DESC, logged_at DESC, feed_id DESC) = 1
