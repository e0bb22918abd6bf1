SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_order,
       movie_id, user_id, requested_on
FROM request_blocks
WHERE well_formed AND movie_id IS NOT NULL
