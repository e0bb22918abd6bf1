WITH users AS (
    SELECT user_id, map(list(place), list(rating)) AS cell, count(*)::INT AS n_filled
    FROM clean_ratings JOIN movie_chart USING (movie_id)
    WHERE place <= 15
    GROUP BY user_id
)
SELECT user_id, cell[1] AS movie_01, cell[2] AS movie_02, cell[3] AS movie_03, cell[4] AS movie_04,
       cell[5] AS movie_05, cell[6] AS movie_06, cell[7] AS movie_07, cell[8] AS movie_08, cell[9] AS movie_09,
       cell[10] AS movie_10, cell[11] AS movie_11, cell[12] AS movie_12, cell[13] AS movie_13,
       cell[14] AS movie_14, cell[15] AS movie_15, n_filled
FROM users
WHERE n_filled >= 12
