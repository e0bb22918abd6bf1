WITH train AS (
    SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS own_mean FROM holdout_split WHERE split = 'train'
), test AS (
    SELECT movie_id, user_id, rating FROM holdout_split WHERE split = 'test'
), alike AS (
    SELECT a.movie_id, b.movie_id AS other, corr(a.rating, b.rating) AS similarity
    FROM train AS a JOIN train AS b USING (user_id)
    GROUP BY ALL
    HAVING count(*) * sum(a.rating * b.rating) > sum(a.rating) * sum(b.rating)
), neighbours AS (
    SELECT test.movie_id, test.user_id, similarity, train.rating - own_mean AS deviation
    FROM test JOIN train USING (user_id) JOIN alike ON alike.movie_id = test.movie_id AND other = train.movie_id
    QUALIFY row_number() OVER (PARTITION BY test.movie_id, test.user_id ORDER BY round(similarity, 9) DESC, other) <= 20
), estimates AS (
    SELECT movie_id, user_id, rating, count(similarity)::INT AS n_neighbours,
           own_mean + coalesce(sum(similarity * deviation) / sum(similarity), 0) AS estimate
    FROM test
    LEFT JOIN (SELECT DISTINCT movie_id, own_mean FROM train) USING (movie_id)
    LEFT JOIN neighbours USING (movie_id, user_id)
    GROUP BY movie_id, user_id, rating, own_mean
)
SELECT * EXCLUDE (estimate),
       if(estimate IS NOT NULL AND user_id IN (SELECT user_id FROM train),
          least(greatest(estimate, 1), 5), (SELECT avg(rating) FROM train)) AS prediction
FROM estimates
