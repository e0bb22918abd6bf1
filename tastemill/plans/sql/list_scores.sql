-- The five list metrics of every listener, for each algorithm and for each alpha of the re-ranking.
WITH lists AS (
    SELECT 'popularity' AS method, listener_id, artist_id FROM popularity_recommendations
    UNION ALL SELECT 'user_based', listener_id, artist_id FROM user_based_recommendations
    UNION ALL SELECT 'item_based', listener_id, artist_id FROM item_based_recommendations
    UNION ALL SELECT alpha::VARCHAR, listener_id, artist_id FROM reranked_lists
), listeners AS (
    SELECT listener_id, count(*) AS n_test,
           unnest(['popularity', 'user_based', 'item_based', '0', '1', '2', '4', '8', '16']) AS method
    FROM plays_split
    WHERE split = 'test'
    GROUP BY listener_id
), entries AS (
    SELECT method, listener_id, count(*) AS n, count(split) AS n_hits, avg(1 - popularity) AS novelty
    FROM lists JOIN artist_popularity USING (artist_id) LEFT JOIN plays_split USING (listener_id, artist_id)
    GROUP BY ALL
), pairs AS (
    SELECT method, listener_id, a.artist_id, b.artist_id AS neighbour_id, true AS both_listed
    FROM lists AS a JOIN lists AS b USING (method, listener_id)
    WHERE a.artist_id < b.artist_id
    UNION ALL
    SELECT method, listener_id, a.artist_id, b.artist_id, false
    FROM lists AS a JOIN train_plays AS b USING (listener_id)
), distances AS (
    SELECT method, listener_id, 1 - avg(coalesce(similarity, 0)) FILTER (both_listed) AS inside,
           1 - avg(coalesce(similarity, 0)) FILTER (NOT both_listed) AS outside
    FROM pairs LEFT JOIN artist_cosines USING (artist_id, neighbour_id)
    GROUP BY ALL
)
SELECT method, listener_id, coalesce(n, 0)::INT AS n_listed, coalesce(n_hits, 0)::INT AS hits,
       hits / 10 AS precision_at_10, hits / n_test AS recall_at_10, novelty,
       coalesce(inside, 0) AS diversity, coalesce(outside, 0) AS serendipity
FROM listeners LEFT JOIN entries USING (method, listener_id) LEFT JOIN distances USING (method, listener_id)
