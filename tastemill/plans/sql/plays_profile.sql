WITH listeners AS (SELECT count(*) AS n FROM named_plays GROUP BY listener_id)
SELECT count(*) AS n_pairs, count(DISTINCT listener_id) AS n_listeners, count(DISTINCT artist_id) AS n_artists,
       1 - nullif(n_pairs, 0) / (n_listeners * n_artists) AS sparsity,
       min(weight) AS min_weight, median(weight) AS median_weight, max(weight) AS max_weight,
       (SELECT median(n) FROM listeners) AS median_artists, (SELECT max(n) FROM listeners) AS max_artists
FROM named_plays
