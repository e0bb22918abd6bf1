-- The user-based lists under each strength of the popularity penalty.
WITH penalised AS (
    SELECT listener_id, artist_id, alpha, score AS base_score, score - alpha * ln(1 + total_weight) AS adjusted_score,
           candidates.place AS base_place
    FROM (SELECT *, unnest([0, 1, 2, 4, 8, 16]) AS alpha FROM user_based_candidates) AS candidates
    JOIN artist_popularity USING (artist_id)
)
SELECT *, row_number() OVER (PARTITION BY alpha, listener_id ORDER BY round(adjusted_score, 9) DESC, artist_id)::INT
              AS place
FROM penalised
QUALIFY place <= 10
