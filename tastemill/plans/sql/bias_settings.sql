-- Setting 1 is the static model and setting 2 the default time-aware one.
SELECT 1 AS setting, NULL::DOUBLE AS lambda_bin, NULL::DOUBLE AS lambda_drift
UNION ALL
SELECT i::INT + 2, [50, 200, 1000][i // 3 + 1], [500, 5000, 50000][i % 3 + 1] FROM range(9) AS grid(i)
