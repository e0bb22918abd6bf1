SELECT listener_id, place, artist_id, base_score, adjusted_score, base_place FROM reranked_lists WHERE alpha = 2
