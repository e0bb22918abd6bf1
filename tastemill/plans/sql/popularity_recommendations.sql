WITH offers AS (
    SELECT *
    FROM (SELECT DISTINCT listener_id FROM plays_split),
         (SELECT artist_id, sum(weight)::BIGINT AS score FROM train_plays GROUP BY artist_id)
)
SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY score DESC, artist_id)::INT AS place,
       artist_id, score
FROM offers ANTI JOIN train_plays USING (listener_id, artist_id)
QUALIFY place <= 10
