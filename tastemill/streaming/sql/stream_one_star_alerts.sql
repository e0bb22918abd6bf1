SELECT movie_id, time_bucket(INTERVAL 6 HOURS, logged_at) - to_hours(hours_back) AS period_start,
       count(*) AS n_ratings, count(*) FILTER (rating = 1) AS n_one_star
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM usable_submissions)
GROUP BY ALL
HAVING n_one_star >= 10 AND n_one_star > n_ratings / 2
