SELECT artist_id,
       row_number() OVER (PARTITION BY artist_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS place,
       neighbour_id, n_common, similarity
FROM artist_cosines
QUALIFY place <= 50
