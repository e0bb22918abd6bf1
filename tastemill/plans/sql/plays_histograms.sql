WITH observed AS (
    SELECT 'log_weight' AS histogram, 50 AS n_bins, ln(1 + weight) AS value FROM named_plays
    UNION ALL
    SELECT 'artists_per_listener', 40, count(*) FROM named_plays GROUP BY listener_id
), spans AS (
    SELECT histogram, min(value) AS low, max(value) AS high, if(high > low, max(n_bins), 1) AS n_bins
    FROM observed
    GROUP BY histogram
), bins AS (
    SELECT histogram, bin_no::INT AS bin_no, bin_no = n_bins AS is_last,
           low + (high - low) * (bin_no - 1) / n_bins AS lower_edge, low + (high - low) * bin_no / n_bins AS upper_edge
    FROM (SELECT *, unnest(generate_series(1, n_bins)) AS bin_no FROM spans)
)
SELECT bins.histogram, bin_no, lower_edge, upper_edge, count(value) AS n_values
FROM bins
LEFT JOIN observed ON observed.histogram = bins.histogram
      AND value + 1e-12 >= lower_edge AND value + 1e-12 < if(is_last, upper_edge + 1, upper_edge)
GROUP BY ALL
