SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
       sum(a.rating * b.rating) / sqrt(sum(a.rating ** 2) * sum(b.rating ** 2)) AS cosine,
       if(count(*) * sum(a.rating * b.rating) = sum(a.rating) * sum(b.rating), 0, corr(a.rating, b.rating)) AS pearson,
       1 / (1 + avg((a.rating - b.rating) ** 2)) AS msd
FROM clean_ratings AS a JOIN clean_ratings AS b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY ALL
