SELECT movie_id, user_id, rating, (draw % 5)::INT AS fold, draw % 5 = 0 AS is_test, draw % 50 = 0 AS in_slice
FROM (SELECT *, ((7919 * user_id::HUGEINT + 104729 * movie_id::HUGEINT) % 10007 + 10007) % 10007 AS draw
      FROM clean_ratings)
