WITH entries AS (
    SELECT report_id, coalesce(split_mode, 'unknown') AS split_mode,
           unnest(sweep) AS entry, unnest(generate_series(1, len(sweep))) AS entry_no
    FROM (SELECT *, json_extract(report, '$.als_sweep[*]') AS sweep FROM readable_reports)
), trials AS (
    SELECT report_id, split_mode, entry_no, try_cast(json_extract(entry, '$.rank')::VARCHAR AS INT) AS factor_rank,
           try_cast(json_extract(entry, '$.regParam')::VARCHAR AS DOUBLE) AS penalty,
           try_cast(json_extract(entry, '$.rmse')::VARCHAR AS DOUBLE) AS rmse
    FROM entries
    WHERE factor_rank + penalty + rmse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_id, factor_rank, penalty ORDER BY entry_no) = 1
), pooled AS (
    SELECT split_mode, factor_rank, penalty, count(*) AS n_reports, count(*) FILTER (won) AS n_wins,
           avg(rmse) AS mean_rmse
    FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY rmse, entry_no) = 1 AS won FROM trials)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY split_mode ORDER BY round(mean_rmse, 9), factor_rank, penalty)::INT AS place
FROM pooled
