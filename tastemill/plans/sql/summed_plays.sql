SELECT listener_id, artist_id, sum(weight)::BIGINT AS weight FROM artist_plays WHERE weight > 0 GROUP BY ALL
