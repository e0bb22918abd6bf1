SELECT * FROM user_based_candidates WHERE place <= 10
