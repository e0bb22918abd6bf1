-- A JSON string keeps its quotes as text, so only JSON numbers survive the cast.
WITH figures AS (
    SELECT report_id, split_mode,
           list_transform(json_extract(report, ['$.best_als_cfg.rank', '$.best_als_cfg.regParam', '$.best_als_cfg.rmse',
                                                '$.probe.residual_alone.rmse', '$.probe.blend.rmse']),
                          lambda found: try_cast(found::VARCHAR AS DOUBLE)) AS figure
    FROM readable_reports
)
SELECT report_id, split_mode, figure[1]::INT AS best_rank, figure[2] AS best_penalty,
       round(figure[3], 4) AS validation_rmse, round(figure[4], 4) AS residual_test_rmse,
       round(figure[5], 4) AS blend_test_rmse, round(figure[4] - figure[3], 4) AS gap
FROM figures
