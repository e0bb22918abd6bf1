SELECT * EXCLUDE (method) FROM list_scores WHERE method = 'user_based'
