WITH entries AS (
    SELECT *, sqrt(sum(log_weight ** 2) OVER (PARTITION BY listener_id)) AS norm FROM train_plays
), cosines AS (
    SELECT a.listener_id, b.listener_id AS neighbour_id, count(*) AS n_common,
           sum(a.log_weight * b.log_weight / (a.norm * b.norm)) AS similarity
    FROM entries AS a JOIN entries AS b ON a.artist_id = b.artist_id AND a.listener_id <> b.listener_id
    GROUP BY ALL
)
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS place,
       neighbour_id, n_common, similarity
FROM cosines
QUALIFY place <= 50
