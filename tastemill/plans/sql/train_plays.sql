SELECT listener_id, artist_id, weight, log_weight FROM plays_split WHERE split = 'train'
