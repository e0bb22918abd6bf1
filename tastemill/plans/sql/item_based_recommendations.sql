WITH votes AS (
    SELECT listener_id, neighbour_id AS artist_id, sum(similarity * log_weight) AS score
    FROM train_plays JOIN artist_neighbours USING (artist_id)
    GROUP BY listener_id, neighbour_id
)
SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY round(score, 9) DESC, artist_id)::INT AS place,
       artist_id, score
FROM votes ANTI JOIN train_plays USING (listener_id, artist_id)
QUALIFY place <= 10
