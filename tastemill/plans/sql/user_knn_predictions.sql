WITH active AS (
    SELECT * FROM holdout_split QUALIFY count(*) OVER (PARTITION BY user_id) >= 30
), train AS (
    SELECT *, avg(rating) OVER (PARTITION BY user_id) AS own_mean FROM active WHERE split = 'train'
), test AS (
    SELECT movie_id, user_id, rating FROM active WHERE split = 'test'
), alike AS (
    SELECT a.user_id, b.user_id AS other, 1 / (1 + avg((a.rating - b.rating) ** 2)) AS similarity
    FROM train AS a JOIN train AS b USING (movie_id)
    GROUP BY ALL
), neighbours AS (
    SELECT test.movie_id, test.user_id, similarity, train.rating - own_mean AS deviation
    FROM test JOIN train USING (movie_id) JOIN alike ON alike.user_id = test.user_id AND other = train.user_id
    QUALIFY row_number() OVER (PARTITION BY test.movie_id, test.user_id ORDER BY round(similarity, 9) DESC, other) <= 40
), estimates AS (
    SELECT movie_id, user_id, rating, count(similarity)::INT AS n_neighbours,
           own_mean + coalesce(sum(similarity * deviation) / sum(similarity), 0) AS estimate
    FROM test
    LEFT JOIN (SELECT DISTINCT user_id, own_mean FROM train) USING (user_id)
    LEFT JOIN neighbours USING (movie_id, user_id)
    GROUP BY movie_id, user_id, rating, own_mean
)
SELECT * EXCLUDE (estimate),
       if(estimate IS NOT NULL AND movie_id IN (SELECT movie_id FROM train),
          least(greatest(estimate, 1), 5), (SELECT avg(rating) FROM train)) AS prediction
FROM estimates
