WITH votes AS (
    SELECT near.listener_id, artist_id, sum(similarity * log_weight) AS score
    FROM listener_neighbours AS near JOIN train_plays AS theirs ON theirs.listener_id = neighbour_id
    GROUP BY ALL
)
SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY round(score, 9) DESC, artist_id)::INT AS place,
       artist_id, score
FROM votes ANTI JOIN train_plays USING (listener_id, artist_id)
