SELECT DISTINCT *
FROM rating_feed
WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rated_on IS NOT NULL AND rating BETWEEN 1 AND 5
