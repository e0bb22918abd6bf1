-- Each pass holds the pairs that the pass before it found strong. The passes end with one that has no weak pair.
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, *, 10::BIGINT AS listener_degree, 10::BIGINT AS artist_degree, false AS settled FROM summed_plays
    UNION ALL
    SELECT *, min(least(listener_degree, artist_degree)) OVER () >= 10
    FROM (SELECT pass + 1, listener_id, artist_id, weight,
                 count(*) OVER (PARTITION BY listener_id) AS listener_degree,
                 count(*) OVER (PARTITION BY artist_id) AS artist_degree
          FROM passes
          WHERE NOT settled AND least(passes.listener_degree, passes.artist_degree) >= 10)
)
SELECT listener_id, artist_id, weight, listener_degree, artist_degree FROM passes WHERE settled
