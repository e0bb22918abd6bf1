SELECT setting, k, user_id, count(*) AS n_rated, count(*) FILTER (relevant) AS n_relevant,
       count(*) FILTER (relevant AND place <= k) AS hits
FROM (SELECT *, unnest([5, 10, 20]) AS k FROM ranked_test_ratings)
GROUP BY ALL
