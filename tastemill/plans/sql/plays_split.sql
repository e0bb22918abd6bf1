SELECT listener_id, artist_id, weight, log_weight,
       if(row_number() OVER (PARTITION BY listener_id ORDER BY draw, artist_id)
              <= greatest(1, count(*) OVER (PARTITION BY listener_id) // 5), 'test', 'train') AS split
FROM (SELECT *, ((7919 * listener_id::HUGEINT + 104729 * artist_id::HUGEINT) % 10007 + 10007) % 10007 AS draw
      FROM plays_core)
