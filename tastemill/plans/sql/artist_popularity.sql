WITH artists AS (
    SELECT artist_id, coalesce(sum(weight) FILTER (split = 'train'), 0)::BIGINT AS total_weight,
           count(*) FILTER (split = 'train') AS n_listeners
    FROM plays_split
    GROUP BY artist_id
)
SELECT *, n_listeners / greatest(max(n_listeners) OVER (), 1) AS popularity,
       row_number() OVER (ORDER BY total_weight DESC, artist_id) AS place
FROM artists
