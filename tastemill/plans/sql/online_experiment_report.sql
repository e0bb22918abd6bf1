WITH logged AS (
    SELECT DISTINCT * FROM experiment_events WHERE session_id IS NOT NULL AND action IS NOT NULL
), servings AS (
    SELECT listener_id, session_id, artist_id, min(logged_at) AS served_at
    FROM logged WHERE action = 'served' AND artist_id IS NOT NULL GROUP BY ALL
), reactions AS (
    SELECT listener_id, served_at, list(action) AS did
    FROM servings JOIN logged USING (listener_id, session_id, artist_id)
    WHERE logged_at >= served_at GROUP BY listener_id, session_id, artist_id, served_at
), served AS (
    SELECT listener_id, min(served_at) AS first_served, avg((did && ['click', 'play', 'like'])::INT) AS acceptance,
           avg((did && ['skip'])::INT) FILTER (did && ['play', 'skip']) AS skip_rate
    FROM reactions GROUP BY ALL
), active AS (
    SELECT listener_id, max(logged_at) AS last_seen,
           count(DISTINCT (session_id, artist_id)) FILTER (action = 'play' AND artist_id IS NOT NULL)
               / count(DISTINCT session_id) AS engagement
    FROM logged GROUP BY ALL
), measured AS (
    SELECT arm, unnest(['acceptance', 'skip_rate', 'engagement', 'retention']) AS metric,
           unnest([acceptance, skip_rate, engagement, (last_seen >= first_served + INTERVAL 7 DAY)::INT]) AS value
    FROM served JOIN active USING (listener_id) JOIN experiment_listeners USING (listener_id)
    WHERE arm IN ('control', 'treatment')
)
SELECT metric, count(a) AS n_control, count(b) AS n_treatment, avg(a) AS control_mean, avg(b) AS treatment_mean,
       avg(b) - avg(a) AS difference, sqrt(var_samp(a) / count(a) + var_samp(b) / count(b)) AS std_error,
       difference - 1.959963984540054 * std_error AS ci_low, difference + 1.959963984540054 * std_error AS ci_high,
       ci_low > 0 OR ci_high < 0 AS significant
FROM (SELECT metric, IF(arm = 'control', value, NULL) AS a, IF(arm = 'treatment', value, NULL) AS b FROM measured)
GROUP BY metric
