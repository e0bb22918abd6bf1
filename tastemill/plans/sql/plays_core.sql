WITH kept AS (
    SELECT * FROM summed_plays
    QUALIFY count(*) OVER (PARTITION BY listener_id) >= 10 AND count(*) OVER (PARTITION BY artist_id) >= 10
)
SELECT *, ln(1 + weight) AS log_weight, dense_rank() OVER (ORDER BY listener_id) - 1 AS listener_index,
       dense_rank() OVER (ORDER BY artist_id) - 1 AS artist_index
FROM kept
