WITH entries AS (SELECT *, sqrt(sum(log_weight ** 2) OVER (PARTITION BY artist_id)) AS norm FROM train_plays)
SELECT a.artist_id, b.artist_id AS neighbour_id, count(*) AS n_common,
       sum(a.log_weight * b.log_weight / (a.norm * b.norm)) AS similarity
FROM entries AS a JOIN entries AS b ON a.listener_id = b.listener_id AND a.artist_id <> b.artist_id
GROUP BY ALL
