WITH cold AS (
    SELECT * FROM summed_plays ANTI JOIN plays_core USING (listener_id)
), tags AS (
    SELECT artist_id, tag_id, count(DISTINCT listener_id) AS votes
    FROM artist_tags
    WHERE tag_id IS NOT NULL
    GROUP BY ALL
), tastes AS (
    SELECT listener_id, tag_id, sum(ln(1 + weight) * votes) AS liking FROM cold JOIN tags USING (artist_id) GROUP BY ALL
), cosines AS (
    SELECT listener_id, artist_id, sum(x * y) AS similarity
    FROM (SELECT *, liking / sqrt(sum(liking ** 2) OVER (PARTITION BY listener_id)) AS x FROM tastes)
    JOIN (SELECT *, votes / sqrt(sum(votes ** 2) OVER (PARTITION BY artist_id)) AS y FROM tags) USING (tag_id)
    GROUP BY ALL
)
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY round(similarity, 9) DESC, artist_id)::INT AS place,
       artist_id, similarity
FROM cosines ANTI JOIN cold USING (listener_id, artist_id)
QUALIFY place <= 10
