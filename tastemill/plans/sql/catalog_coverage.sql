WITH counted AS (
    SELECT k, (SELECT count(DISTINCT movie_id) FROM ranked_test_ratings WHERE setting = 1 AND place <= k) AS n,
           (SELECT count(*) FROM parse_movie_titles) AS catalog_size,
           (SELECT count(DISTINCT movie_id) FROM clean_ratings) AS n_rated
    FROM (SELECT unnest([5, 10]) AS k)
)
SELECT k, n AS n_recommended, catalog_size, if(catalog_size = 0, 0, n / catalog_size) AS coverage,
       n_rated, if(n_rated = 0, 0, n / n_rated) AS rated_coverage
FROM counted
